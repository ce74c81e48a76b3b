SELECT feed, batch_date, url, title || content || c_content AS concatenated FROM batches
