SELECT feed, url, c_author, c_content,
       min(batch_date) AS first_seen, count(DISTINCT batch_date) AS n_days
FROM loadable
ANTI JOIN (SELECT feed, url, c_author, c_content FROM warehouse
           UNION
           SELECT feed, url, c_author, c_content FROM appended) kept
    USING (feed, url, c_author, c_content)
GROUP BY ALL
