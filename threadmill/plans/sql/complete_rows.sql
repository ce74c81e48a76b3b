SELECT feed, title, url, datetime, content, c_author, c_datetime, c_content, batch_date
FROM loadable
