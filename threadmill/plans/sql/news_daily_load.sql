SELECT dup_hash, title, url, datetime, content, c_author, c_datetime, c_content, concatenated
FROM unstored
WHERE feed = 'news' AND batch_date = DATE '2024-02-29'
