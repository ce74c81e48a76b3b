WITH counts AS (
    SELECT feed, week_start, lower(word) AS term, count(DISTINCT url) AS n_posts
    FROM (SELECT feed, url, date_trunc('week', posted_at)::DATE AS week_start,
                 unnest(regexp_extract_all(title, '[\p{L}\p{Nd}]+')) AS word
          FROM stored_rows
          WHERE url IS NOT NULL AND posted_at IS NOT NULL)
    GROUP BY ALL
),
gains AS (
    SELECT c.*, coalesce(p.n_posts, 0) AS n_previous, c.n_posts - coalesce(p.n_posts, 0) AS gain
    FROM counts c
    LEFT JOIN counts p ON p.feed = c.feed AND p.term = c.term AND p.week_start = c.week_start - 7
)
SELECT feed, week_start,
       row_number() OVER (PARTITION BY feed, week_start ORDER BY gain DESC, term)::INT AS place,
       term, n_posts, n_previous, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 20
