SELECT feed, batch_date, dup_hash, title, url, datetime, content, c_author, c_datetime, c_content
FROM appended
