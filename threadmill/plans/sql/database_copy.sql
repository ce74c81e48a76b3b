SELECT dup_hash, title, url, datetime, content, c_author, c_datetime, c_content, concatenated
FROM news_warehouse
