SELECT feed, dup_hash, batch_date, title, url, datetime, content, c_author, c_datetime, c_content,
       count(*) OVER (PARTITION BY feed, dup_hash) - 1 AS n_skipped
FROM unstored
QUALIFY row_number() OVER (
    PARTITION BY feed, dup_hash
    ORDER BY batch_date, url, datetime, c_datetime, c_author, title, content
) = 1
