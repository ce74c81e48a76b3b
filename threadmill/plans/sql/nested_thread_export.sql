WITH complete AS (
    SELECT * FROM warehouse
    WHERE title || url || datetime || content || c_author || c_datetime || c_content IS NOT NULL
),
posts AS (
    SELECT feed, url, title, datetime, content FROM complete
    QUALIFY row_number() OVER (PARTITION BY feed, url ORDER BY title, datetime, content) = 1
),
threads AS (
    SELECT feed, url, count(*) AS n_comments,
           list({'c_author': c_author, 'c_datetime': c_datetime, 'c_content': c_content}
                ORDER BY c_datetime, c_author, c_content) AS comments
    FROM (SELECT DISTINCT feed, url, c_author, c_datetime, c_content FROM complete)
    GROUP BY feed, url
)
SELECT * FROM posts JOIN threads USING (feed, url)
