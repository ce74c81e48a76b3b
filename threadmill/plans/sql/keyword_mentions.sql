SELECT feed, posted_at::DATE AS post_date, keyword,
       count(DISTINCT url) FILTER (contains(lower(nfc_normalize(title)), keyword)
                                   OR contains(lower(nfc_normalize(content)), keyword)) AS n_posts,
       count(DISTINCT (url, c_author, c_datetime, c_content))
           FILTER (c_author || c_datetime IS NOT NULL
                   AND contains(lower(nfc_normalize(c_content)), keyword)) AS n_comments
FROM (SELECT *, unnest(['리콜', '전기차', '보조금', '가람결', 'quorvex']) AS keyword
      FROM stored_rows)
WHERE url IS NOT NULL AND posted_at IS NOT NULL
GROUP BY ALL
HAVING n_posts + n_comments > 0
