SELECT feed, c_author,
       count(*) AS n_comments,
       count(DISTINCT url) AS n_posts,
       avg(length(c_content)) AS mean_length,
       first(site ORDER BY n_on_site DESC, site) AS top_site,
       count(DISTINCT commented_at::DATE) AS n_active_days,
       min(commented_at::DATE) AS first_day,
       max(commented_at::DATE) AS last_day
FROM (SELECT *, count(*) OVER (PARTITION BY feed, c_author, site) AS n_on_site FROM stored_comments)
WHERE c_author <> ''
GROUP BY feed, c_author
