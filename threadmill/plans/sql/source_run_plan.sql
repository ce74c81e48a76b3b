WITH runs AS (
    SELECT source_url, feed, DATE '2024-03-01' + unnest(range(7))::INT AS run_date
    FROM crawl_sources
),
planned AS (
    SELECT source_url, run_date, feed,
           run_date - (feed = 'news')::INT AS batch_date,
           replace(source_url, '{day}', strftime(batch_date, '%Y%m%d')) AS listing_url,
           strftime(batch_date, '%Y%m%d')
               || if(feed = 'news', '_news.parquet', '_community.parquet') AS batch_file
    FROM runs
)
SELECT *,
       EXISTS (SELECT 1 FROM listing_pages l
               WHERE l.url = p.listing_url AND l.batch_date = p.batch_date
                 AND l.html IS NOT NULL) AS captured
FROM planned p
