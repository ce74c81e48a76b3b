SELECT dup_hash, title, url, datetime, content, c_author, c_datetime, c_content, concatenated
FROM unstored
WHERE feed = 'forum' AND batch_date = DATE '2024-03-01'
