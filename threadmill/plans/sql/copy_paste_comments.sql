SELECT c_content,
       count(DISTINCT (feed, url)) AS n_posts,
       count(*) AS n_comments,
       count(DISTINCT (feed, c_author)) FILTER (c_author <> '') AS n_authors,
       count(DISTINCT feed)::INT AS n_feeds
FROM stored_comments
WHERE length(c_content) >= 20
GROUP BY c_content
HAVING n_posts >= 3
