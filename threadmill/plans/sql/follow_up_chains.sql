WITH RECURSIVE posts AS (
    SELECT DISTINCT url FROM forum_warehouse WHERE url IS NOT NULL
),
parents AS (
    SELECT url, min(link) AS parent_url
    FROM posts
    LEFT JOIN (SELECT * FROM forum_quotations WHERE link <> url AND link IN (SELECT url FROM posts))
        USING (url)
    GROUP BY url
),
chains(url, root_url, depth) AS (
    SELECT url, url, 0 FROM parents WHERE parent_url IS NULL
    UNION ALL
    SELECT p.url, c.root_url, c.depth + 1 FROM chains c JOIN parents p ON p.parent_url = c.url
)
SELECT url, parent_url, root_url, depth FROM parents LEFT JOIN chains USING (url)
