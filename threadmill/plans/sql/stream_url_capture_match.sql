SELECT feed, batch_date, url,
       min(fetched_at) FILTER (html IS NOT NULL) AS first_fetched_at,
       CASE WHEN first_fetched_at IS NULL THEN 'missing'
            WHEN first_fetched_at < batch_date + (feed = 'news')::INT + INTERVAL 9 HOUR
                THEN 'on_time'
            ELSE 'late' END AS status
FROM listed LEFT JOIN page_captures USING (feed, batch_date, url)
GROUP BY feed, batch_date, url
