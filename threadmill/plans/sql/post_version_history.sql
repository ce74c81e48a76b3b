WITH states AS (
    SELECT feed, url, batch_date, title, content FROM batches
    WHERE url || title || content IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed, url, batch_date ORDER BY title DESC, content DESC
    ) = 1
),
changes AS (
    SELECT *, [title, content] IS DISTINCT FROM lag([title, content]) OVER by_day AS changed
    FROM states
    WINDOW by_day AS (PARTITION BY feed, url ORDER BY batch_date)
),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY feed, url ORDER BY batch_date)::INT AS version_no
    FROM changes
)
SELECT feed, url, version_no, title, content,
       min(batch_date) AS valid_from,
       max(batch_date) AS last_seen,
       lead(min(batch_date)) OVER (PARTITION BY feed, url ORDER BY version_no) AS valid_to
FROM numbered
GROUP BY feed, url, version_no, title, content
