SELECT feed, batch_date, column_name,
       count(*) AS n_rows,
       count(*) FILTER (cell IS NULL) AS n_null,
       count(*) FILTER (cell = '') AS n_empty,
       count(DISTINCT cell) AS n_distinct,
       max(length(cell))::INT AS max_length
FROM batches
UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (title, url, datetime, content, c_author, c_datetime, c_content)
)
GROUP BY ALL
