WITH days AS (
    SELECT DISTINCT feed, batch_date FROM batches
),
counted AS (
    SELECT feed, batch_date,
           (SELECT count(*) FROM appended a
            WHERE a.feed = d.feed AND a.batch_date = d.batch_date) AS n_new,
           (SELECT count(*) FROM warehouse w WHERE w.feed = d.feed) AS n_before
    FROM days d
)
SELECT feed, 1 AS pass_no, batch_date, n_new,
       (n_before + sum(n_new) OVER (PARTITION BY feed ORDER BY batch_date))::BIGINT AS n_target
FROM counted
UNION ALL
SELECT feed, 2, batch_date, 0, (n_before + sum(n_new) OVER (PARTITION BY feed))::BIGINT
FROM counted
