SELECT feed, comment_date,
       row_number() OVER (
           PARTITION BY feed, comment_date ORDER BY n_comments DESC, n_authors DESC, url
       )::INT AS place,
       url, n_comments, n_authors
FROM (SELECT feed, commented_at::DATE AS comment_date, url,
             count(*) AS n_comments, count(DISTINCT nullif(c_author, '')) AS n_authors
      FROM stored_comments
      WHERE commented_at IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 10
