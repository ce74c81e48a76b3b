SELECT feed, batch_date, title, url, datetime, content, c_author, c_datetime, c_content,
       concat_ws(',',
                 if(title IS NULL, 'title', NULL),
                 if(url IS NULL, 'url', NULL),
                 if(datetime IS NULL, 'datetime', NULL),
                 if(content IS NULL, 'content', NULL),
                 if(c_author IS NULL, 'c_author', NULL),
                 if(c_datetime IS NULL, 'c_datetime', NULL),
                 if(c_content IS NULL, 'c_content', NULL)) AS null_columns
FROM batches
WHERE null_columns <> ''
