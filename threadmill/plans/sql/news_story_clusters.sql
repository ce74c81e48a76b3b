WITH RECURSIVE articles AS (
    SELECT url, title, content FROM timed WHERE feed = 'news' AND url IS NOT NULL
),
texts AS (
    SELECT url, 'title:' || title AS text FROM articles WHERE title <> ''
    UNION
    SELECT url, 'content:' || content FROM articles WHERE content <> ''
),
copies AS (
    SELECT url AS a, min(url) OVER (PARTITION BY text) AS b FROM texts
),
links AS (
    SELECT a, b FROM copies UNION SELECT b, a FROM copies
),
reached(url, origin) AS (
    SELECT DISTINCT url, url FROM articles WHERE url NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = url AND b > origin
)
SELECT url, min(origin) AS story_url, count(*) OVER (PARTITION BY min(origin)) AS story_size
FROM reached
GROUP BY url
