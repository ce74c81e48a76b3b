SELECT DISTINCT feed, batch_date + (feed = 'news')::INT AS run_date,
       strftime(batch_date, '%Y%m%d') AS label
FROM batches
