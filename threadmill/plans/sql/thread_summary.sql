SELECT feed, url,
       count(*) AS n_comments,
       count(DISTINCT nullif(c_author, '')) AS n_authors,
       posted_at,
       min(commented_at) AS first_comment_at,
       max(commented_at) AS last_comment_at,
       median(date_diff('minute', posted_at, commented_at))::DOUBLE AS median_delay_minutes
FROM stored_comments
JOIN (SELECT feed, url, min(posted_at) AS posted_at FROM stored_rows GROUP BY ALL) USING (feed, url)
GROUP BY feed, url, posted_at
