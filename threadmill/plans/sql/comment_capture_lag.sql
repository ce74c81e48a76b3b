WITH lags AS (
    SELECT feed, (min(batch_date) + (feed = 'news')::INT - commented_at::DATE)::INT AS lag_days
    FROM timed
    WHERE batch_date IS NOT NULL AND commented_at IS NOT NULL
      AND url || c_author || c_content IS NOT NULL
    GROUP BY feed, url, c_author, c_datetime, c_content, commented_at
)
SELECT feed, lag_days, count(*) AS n_comments,
       sum(count(*)) OVER (PARTITION BY feed ORDER BY lag_days)
           / sum(count(*)) OVER (PARTITION BY feed) AS cumulative_share
FROM lags
GROUP BY feed, lag_days
