SELECT feed, batch_date, count(*) AS n_rows,
       strftime(batch_date, '%Y%m%d')
           || if(feed = 'news', '_news.parquet', '_community.parquet') AS batch_file
FROM batches
GROUP BY feed, batch_date
