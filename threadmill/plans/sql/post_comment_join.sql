SELECT p.feed, p.batch_date, p.title, p.url, p.datetime, p.content,
       c.c_author, c.c_datetime, c.c_content
FROM parsed_posts p
JOIN parsed_comments c
    ON p.feed = c.feed AND p.batch_date = c.batch_date
    AND p.title IS NOT DISTINCT FROM c.title
    AND p.url IS NOT DISTINCT FROM c.url
    AND p.datetime IS NOT DISTINCT FROM c.datetime
    AND p.content IS NOT DISTINCT FROM c.content
