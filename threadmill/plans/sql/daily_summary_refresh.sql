SELECT feed, commented_at::DATE AS comment_date,
       count(DISTINCT (url, c_author, c_datetime, c_content)) AS n_comments,
       count(DISTINCT url) AS n_posts,
       count(DISTINCT nullif(c_author, '')) AS n_authors
FROM timed
WHERE commented_at IS NOT NULL AND url || c_author || c_content IS NOT NULL
GROUP BY ALL
