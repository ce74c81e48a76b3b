WITH requests (feed, c_author) AS (
    VALUES ('forum', '졸린바퀴'), ('forum', '둥근경적'), ('news', 'lwpsw****')
), kept AS (
    SELECT * FROM warehouse ANTI JOIN requests USING (feed, c_author)
), loaded AS (
    SELECT * FROM loadable
    ANTI JOIN requests USING (feed, c_author)
    ANTI JOIN kept USING (feed, dup_hash)
    QUALIFY batch_date = min(batch_date) OVER (PARTITION BY feed, dup_hash)
)
SELECT feed, dup_hash, title, url, datetime, content, c_author, c_datetime, c_content, concatenated
FROM (FROM kept UNION ALL BY NAME FROM loaded)
