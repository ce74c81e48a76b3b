SELECT feed, url,
       count(DISTINCT (title, content)) AS n_versions,
       count(DISTINCT (c_author, c_datetime, c_content)) AS n_comments,
       count(*) AS n_rows,
       count(DISTINCT (title, content, c_author, c_datetime, c_content)) - n_comments
           AS n_reinserted
FROM warehouse
WHERE title || url || datetime || content || c_author || c_datetime || c_content IS NOT NULL
GROUP BY feed, url
HAVING n_versions > 1
