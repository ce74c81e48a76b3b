SELECT feed, url FROM listed
