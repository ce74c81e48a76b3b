SELECT feed, batch_date, url, c_author, dup_hash FROM loadable
