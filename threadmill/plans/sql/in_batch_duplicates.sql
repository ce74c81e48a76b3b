SELECT feed, batch_date, dup_hash,
       count(*) AS n_rows,
       count(DISTINCT (title, url, datetime, content, c_author, c_datetime, c_content))
           AS n_distinct_rows,
       count(DISTINCT c_author) AS n_authors,
       count(DISTINCT url) AS n_urls
FROM loadable
GROUP BY ALL
HAVING count(*) > 1
