SELECT feed, batch_date, title, url, datetime, content, c_author, c_datetime, c_content FROM batches
