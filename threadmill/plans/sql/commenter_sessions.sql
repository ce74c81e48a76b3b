WITH moments AS (
    SELECT feed, c_author, commented_at,
           lag(commented_at) OVER (PARTITION BY feed, c_author ORDER BY commented_at) AS previous
    FROM (SELECT DISTINCT feed, c_author, commented_at FROM stored_comments
          WHERE c_author <> '' AND commented_at IS NOT NULL)
),
numbered AS (
    SELECT feed, c_author, commented_at,
           count(*) FILTER (previous IS NULL OR commented_at > previous + INTERVAL 30 MINUTE)
               OVER (PARTITION BY feed, c_author ORDER BY commented_at)::INT AS session_no
    FROM moments
)
SELECT feed, c_author, session_no,
       min(commented_at) AS started_at, max(commented_at) AS ended_at,
       count(*) AS n_comments, count(DISTINCT url) AS n_posts
FROM stored_comments JOIN numbered USING (feed, c_author, commented_at)
GROUP BY ALL
