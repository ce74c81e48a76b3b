SELECT (3 - bit_count(grouping(feed, site, board)))::INT AS level,
       coalesce(feed, '*') AS feed, coalesce(site, '*') AS site, coalesce(board, '*') AS board,
       count(*) AS n_comments,
       count(DISTINCT post) AS n_posts,
       count(DISTINCT person) FILTER (c_author <> '') AS n_authors
FROM (SELECT *, regexp_extract(url, '[?&]board=([^&#]*)', 1) AS board,
             [feed, url] AS post, [feed, c_author] AS person
      FROM stored_comments)
GROUP BY ROLLUP (feed, site, board)
