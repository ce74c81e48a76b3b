SELECT dup_hash, title, url, datetime, content, c_author, c_datetime, c_content, concatenated
FROM loadable
WHERE feed = 'news'
QUALIFY batch_date = min(batch_date) OVER (PARTITION BY dup_hash)
