WITH without_the_run AS (
    SELECT * FROM unstored WHERE batch_date + (feed = 'news')::INT != DATE '2024-03-04'
    QUALIFY batch_date = min(batch_date) OVER (PARTITION BY feed, dup_hash)
), changes AS (
    SELECT 'removed' AS change_type, * FROM (FROM appended EXCEPT ALL FROM without_the_run)
    UNION ALL
    SELECT 'added' AS change_type, * FROM (FROM without_the_run EXCEPT ALL FROM appended)
)
SELECT feed, change_type, batch_date, dup_hash,
       title, url, datetime, content, c_author, c_datetime, c_content
FROM changes
