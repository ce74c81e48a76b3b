WITH carried AS (
    SELECT sha256(url || c_author || c_datetime || c_content) AS dup_hash,
           url, c_author, c_datetime, c_content, NULL::DATE AS batch_date
    FROM forum_warehouse
),
landed AS (
    SELECT sha256(url || c_author || c_datetime || c_content) AS dup_hash,
           url, c_author, c_datetime, c_content, batch_date
    FROM loadable
    WHERE feed = 'forum'
)
SELECT * FROM carried
UNION ALL
SELECT * FROM landed l
WHERE NOT EXISTS (SELECT 1 FROM carried c WHERE c.dup_hash = l.dup_hash)
QUALIFY batch_date = min(batch_date) OVER (PARTITION BY dup_hash)
