SELECT feed, dup_hash, url, c_author, c_datetime,
       CASE
           WHEN dup_hash || title || url || datetime || content
                || c_author || c_datetime || c_content || concatenated IS NULL THEN 'null_value'
           WHEN concatenated <> title || content || c_content THEN 'text_mismatch'
           WHEN dup_hash <> sha256(concatenated) THEN 'hash_mismatch'
       END AS problem,
       sha256(title || content || c_content) AS expected_hash
FROM warehouse
WHERE problem IS NOT NULL
