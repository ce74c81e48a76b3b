SELECT feed, dup_hash, url, datetime, c_datetime, posted_at, commented_at FROM stored_rows
