SELECT q.link AS news_url,
       count(DISTINCT q.url) AS n_forum_posts,
       count(c.url) AS n_forum_comments,
       (SELECT count(*) FROM stored_comments n
        WHERE n.feed = 'news' AND n.url = q.link) AS n_news_comments
FROM forum_quotations q
LEFT JOIN stored_comments c ON c.feed = 'forum' AND c.url = q.url
WHERE q.link IN (SELECT url FROM news_warehouse)
GROUP BY q.link
