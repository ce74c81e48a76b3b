WITH attempts AS (
    SELECT feed, url, batch_date,
           max(capture_id) FILTER (html IS NOT NULL) AS capture_id,
           arg_max(fetched_at, capture_id) FILTER (html IS NOT NULL) AS fetched_at,
           count(*) AS n_attempts
    FROM page_captures
    GROUP BY feed, url, batch_date
)
SELECT feed, url, batch_date, count(*) AS n_listed, capture_id, fetched_at,
       coalesce(n_attempts, 0) AS n_attempts
FROM listed LEFT JOIN attempts USING (feed, url, batch_date)
GROUP BY ALL
