"""Reports on the ingestion process and the ingested data, as DataFrame transformations.

Unless documented otherwise, inputs have a `feed` column and results are computed per feed. Comments
are identified by URL, author, time and text, so duplicate rows do not affect comment reports.
"""
