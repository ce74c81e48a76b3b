WITH stages AS (
    SELECT feed, batch_date, 'landed' AS stage, NULL AS dup_hash FROM batches
    UNION ALL
    SELECT feed, batch_date, 'loadable', NULL FROM loadable
    UNION ALL
    SELECT feed, batch_date, 'unstored', NULL FROM unstored
    UNION ALL
    SELECT feed, batch_date, 'appended', dup_hash FROM appended
)
SELECT feed, batch_date,
       count(*) FILTER (stage = 'landed') AS n_rows,
       count(*) FILTER (stage = 'landed') - count(*) FILTER (stage = 'loadable') AS n_incomplete,
       count(*) FILTER (stage = 'loadable') - count(*) FILTER (stage = 'unstored') AS n_stored,
       count(*) FILTER (stage = 'unstored') - count(*) FILTER (stage = 'appended') AS n_earlier,
       count(*) FILTER (stage = 'appended') AS n_new,
       count(DISTINCT dup_hash) AS n_new_hashes
FROM stages
GROUP BY feed, batch_date
