SELECT feed, lower(word) AS term, count(*) AS n_estimate,
       sum(count(*)) OVER (PARTITION BY feed)::BIGINT AS n_total
FROM (SELECT feed, unnest(regexp_extract_all(c_content, '[\p{L}\p{Nd}]+')) AS word
      FROM stored_comments)
GROUP BY feed, lower(word)
QUALIFY n_estimate >= 0.0035 * n_total
