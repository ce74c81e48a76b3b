SELECT feed, count(*) AS n_new FROM appended GROUP BY feed
