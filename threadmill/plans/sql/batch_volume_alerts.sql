WITH sizes AS (
    SELECT feed, batch_date, count(*) AS n FROM batches GROUP BY ALL
),
calendar AS (
    SELECT feed, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS batch_date
    FROM (SELECT feed, min(batch_date) AS first_day, max(batch_date) AS last_day
          FROM sizes GROUP BY feed)
),
compared AS (
    SELECT c.feed, c.batch_date, coalesce(s.n, 0) AS n_rows,
           (SELECT median(e.n)::DOUBLE FROM sizes e
            WHERE e.feed = c.feed
              AND e.batch_date BETWEEN c.batch_date - 7 AND c.batch_date - 1) AS baseline
    FROM calendar c LEFT JOIN sizes s USING (feed, batch_date)
)
SELECT *,
       CASE WHEN n_rows = 0 THEN 'missing' WHEN n_rows < baseline / 2 THEN 'low' ELSE 'ok' END
           AS status
FROM compared
