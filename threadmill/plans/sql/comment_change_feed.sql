WITH snapshots AS (
    SELECT DISTINCT url, batch_date, c_author, c_content FROM forum_batches
    WHERE url || c_author || c_content IS NOT NULL
),
captures AS (
    SELECT url, batch_date,
           lag(batch_date) OVER (PARTITION BY url ORDER BY batch_date) AS previous_date
    FROM (SELECT DISTINCT url, batch_date FROM snapshots)
),
later AS (
    SELECT c.*, c_author, c_content
    FROM captures c JOIN snapshots s ON s.url = c.url AND s.batch_date = c.batch_date
),
earlier AS (
    SELECT c.*, c_author, c_content
    FROM captures c JOIN snapshots s ON s.url = c.url AND s.batch_date = c.previous_date
)
SELECT url, batch_date, c_author, c_content, 'added' AS change_type, previous_date
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT url, batch_date, c_author, c_content, 'removed', previous_date
FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
