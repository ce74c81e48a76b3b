SELECT feed, time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start,
       count(*) AS n_captures,
       count(*) FILTER (html IS NULL) AS n_failed,
       count(*) FILTER (fetched_at::DATE > batch_date + (feed = 'news')::INT) AS n_delayed,
       sum(coalesce(strlen(html), 0))::BIGINT AS html_bytes
FROM page_captures
GROUP BY ALL
