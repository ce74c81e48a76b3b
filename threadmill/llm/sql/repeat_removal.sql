WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM texts
), windows AS (
    SELECT doc_id, word, place, CASE WHEN place + 34 <= n THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS phrase
    FROM places
), repeats AS (
    SELECT *, phrase IS NOT NULL AND count(*) OVER (PARTITION BY phrase) > 1 AS is_repeated
    FROM windows
), verdicts AS (
    SELECT doc_id, word, place, bool_or(is_repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN verdicts USING (doc_id)
GROUP BY doc_id
