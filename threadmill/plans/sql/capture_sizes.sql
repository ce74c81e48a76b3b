SELECT feed, capture_id, url, batch_date, fetched_at,
       strlen(html)::INT AS html_bytes, strlen(comments_html)::INT AS comments_html_bytes
FROM page_captures
