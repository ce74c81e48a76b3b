SELECT feed, url, title, datetime, content,
       min(batch_date) OVER (PARTITION BY feed, url) AS first_seen,
       batch_date AS last_seen
FROM batches
WHERE title || url || datetime || content IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed, url ORDER BY batch_date DESC, title DESC, content DESC, datetime DESC
) = 1
