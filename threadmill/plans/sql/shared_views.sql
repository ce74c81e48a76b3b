-- Views over the input tables that the other statements build on.
batches AS (
    SELECT 'forum' AS feed, * FROM forum_batches
    UNION ALL
    SELECT 'news' AS feed, * FROM news_batches
),
warehouse AS (
    SELECT 'forum' AS feed, * FROM forum_warehouse
    UNION ALL
    SELECT 'news' AS feed, * FROM news_warehouse
),
page_captures AS (
    SELECT 'forum' AS feed, * FROM forum_pages
    UNION ALL BY NAME
    SELECT 'news' AS feed, * FROM news_pages
),
-- The lines of the URL lists that are neither null nor blank.
listed AS (
    SELECT feed, batch_date, url FROM url_lists WHERE regexp_matches(url, '[^\t-\r\x{85}\p{Z}]')
),
-- The batch rows without a null, fingerprinted.
loadable AS (
    SELECT *,
           title || content || c_content AS concatenated,
           sha256(title || content || c_content) AS dup_hash
    FROM batches
    WHERE title || url || datetime || content || c_author || c_datetime || c_content IS NOT NULL
),
unstored AS (
    SELECT * FROM loadable l
    WHERE NOT EXISTS (SELECT 1 FROM warehouse w WHERE w.feed = l.feed AND w.dup_hash = l.dup_hash)
),
-- What loading all batches in date order appends.
appended AS (
    SELECT * FROM unstored
    QUALIFY batch_date = min(batch_date) OVER (PARTITION BY feed, dup_hash)
),
-- Stored and landed rows with their readable times; batch_date is null for the stored ones.
timed AS (
    SELECT *,
           regexp_extract(url, '://([^/]*)', 1) AS site,
           CASE
               WHEN feed = 'forum' AND regexp_full_match(datetime, '\d{4}\.\d\d\.\d\d \d\d:\d\d')
                   THEN try_strptime(datetime, '%Y.%m.%d %H:%M')
               WHEN feed = 'news'
                    AND regexp_full_match(datetime,
                                          '\d{4}\.\d\d\.\d\d\. 오[전후] ([1-9]|1[0-2]):\d\d')
                   THEN try_strptime(replace(replace(datetime, '오전', 'AM'), '오후', 'PM'),
                                     '%Y.%m.%d. %p %I:%M')
           END AS posted_at,
           CASE
               WHEN feed = 'forum' AND regexp_full_match(c_datetime, '\d\d\.\d\d\.\d\d \d\d:\d\d')
                   THEN try_strptime('20' || c_datetime, '%Y.%m.%d %H:%M')
               WHEN feed = 'news' AND regexp_full_match(c_datetime, '\d{4}\.\d\d\.\d\d\. \d\d:\d\d')
                   THEN try_strptime(c_datetime, '%Y.%m.%d. %H:%M')
           END AS commented_at
    FROM (SELECT * FROM warehouse UNION ALL BY NAME SELECT * FROM batches)
),
stored_rows AS (
    SELECT * FROM timed WHERE batch_date IS NULL
),
stored_comments AS (
    SELECT DISTINCT feed, url, c_author, c_datetime, c_content, site, commented_at
    FROM stored_rows
    WHERE url || c_author || c_datetime || c_content IS NOT NULL
),
forum_quotations AS (
    SELECT DISTINCT url, link
    FROM (SELECT url, unnest(regexp_extract_all(content, 'https://[^\t-\r\x{85}\p{Z}]*')) AS link
          FROM forum_warehouse
          WHERE url IS NOT NULL)
)
