WITH seen AS (
    SELECT url, min(batch_date) AS new_on, max(batch_date) AS last_on,
           max(min(batch_date)) OVER (PARTITION BY url) AS last_growth
    FROM forum_batches
    WHERE url || c_author || c_content IS NOT NULL
    GROUP BY url, c_author, c_content
)
SELECT url, count(*) AS n_comments, min(new_on) AS first_seen, max(last_on) AS last_seen,
       last_growth, count(*) FILTER (new_on = last_growth) AS n_last_growth
FROM seen
GROUP BY url, last_growth
