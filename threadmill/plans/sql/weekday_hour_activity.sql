WITH counts AS (
    SELECT (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour_of_day,
           count(*) FILTER (feed = 'forum') AS n_forum, count(*) FILTER (feed = 'news') AS n_news
    FROM range(168) slots(slot)
    LEFT JOIN stored_comments ON slot = (isodow(commented_at) - 1) * 24 + hour(commented_at)
    GROUP BY slot
)
SELECT *,
       n_forum / nullif(sum(n_forum) OVER (), 0) AS forum_share,
       n_news / nullif(sum(n_news) OVER (), 0) AS news_share
FROM counts
