WITH weeks AS (
    SELECT DISTINCT feed, c_author, date_trunc('week', commented_at)::DATE AS monday
    FROM stored_rows
    WHERE c_author <> '' AND commented_at IS NOT NULL
),
cohorts AS (
    SELECT feed, c_author, min(monday) AS cohort_week,
           count(*) OVER (PARTITION BY feed, min(monday)) AS cohort_size
    FROM weeks
    GROUP BY feed, c_author
)
SELECT feed, cohort_week, ((monday - cohort_week) // 7)::INT AS week_offset,
       count(*) AS n_active, cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (feed, c_author)
GROUP BY feed, cohort_week, monday, cohort_size
