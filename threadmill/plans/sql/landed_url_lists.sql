SELECT feed, batch_date, url FROM listed
