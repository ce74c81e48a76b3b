SELECT sha256(concat_ws(':',
                        strlen(feed), feed,
                        coalesce(strlen(title), -1), title,
                        coalesce(strlen(url), -1), url,
                        coalesce(strlen(datetime), -1), datetime,
                        coalesce(strlen(content), -1), content)) AS post_key,
       feed, title, url, datetime, content, count(*) AS n_comment_rows
FROM warehouse
GROUP BY feed, title, url, datetime, content
