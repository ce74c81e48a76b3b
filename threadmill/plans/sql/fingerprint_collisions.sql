SELECT feed, sha256(title || content || c_content) AS dup_hash,
       length(title)::INT AS title_length,
       length(content)::INT AS content_length,
       count(*) OVER (PARTITION BY feed, title || content || c_content) AS n_variants
FROM (SELECT feed, title, content, c_content FROM batches
      UNION
      SELECT feed, title, content, c_content FROM warehouse)
WHERE title || content || c_content IS NOT NULL
QUALIFY n_variants > 1
