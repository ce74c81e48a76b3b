"""Test data builders and result comparison helpers. All data is synthetic."""

import re
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from html import escape
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill import schemas

DAY_1 = date(2024, 3, 1)
DAY_2 = date(2024, 3, 2)
DAY_3 = date(2024, 3, 3)

TABLE_SCHEMAS = {
    "crawl_sources": schemas.SOURCES_SCHEMA,
    "listing_pages": schemas.CAPTURES_SCHEMA,
    "forum_pages": schemas.CAPTURES_SCHEMA,
    "news_pages": schemas.CAPTURES_SCHEMA,
    "pages": schemas.PLAIN_PAGES_SCHEMA,
    "url_lists": schemas.URL_LISTS_SCHEMA,
    "parsed_posts": schemas.PARSED_POSTS_SCHEMA,
    "parsed_comments": schemas.PARSED_COMMENTS_SCHEMA,
    "forum_batches": schemas.DATED_BATCHES_SCHEMA,
    "news_batches": schemas.DATED_BATCHES_SCHEMA,
    "forum_warehouse": schemas.WAREHOUSE_SCHEMA,
    "news_warehouse": schemas.WAREHOUSE_SCHEMA,
}


def create_arrow_table(rows, schema):
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(folder, tables):
    """Write every input table, empty unless `tables` has rows for it, and return the folder."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder, query):
    """Run a DuckDB query on the input tables in `folder` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
        result = conn.sql(query)
        return list(result.columns), result.fetchall()


def _to_hashable(value):
    if isinstance(value, float):
        return f"{value:.9f}"
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows):
    """Convert rows to a multiset so that comparisons ignore order but count duplicates."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"#\d+L?", "", plan.split("== Initial Plan ==")[0])


def count_spark_jobs(spark, func):
    """Call `func` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@contextmanager
def settings(spark, values):
    """Override Spark session config values for the duration of a `with` block."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def batch_row(c_content="hello", day=DAY_1, **changes):
    return {
        "title": "T",
        "url": "https://f.example.com/read?board=import&no=1",
        "datetime": "2024.02.17 09:00",
        "content": "B",
        "c_author": "a",
        "c_datetime": "24.02.17 09:05",
        "c_content": c_content,
        "batch_date": day,
        **changes,
    }


def create_batch_df(spark, *rows):
    return create_df(spark, rows, schemas.DATED_BATCHES_SCHEMA)


def make_capture(capture_id, url, html, day=DAY_1, **changes):
    return {
        "capture_id": capture_id,
        "url": url,
        "batch_date": day,
        "fetched_at": datetime(day.year, day.month, day.day, 0, 1),
        "html": html,
        **changes,
    }


def _render_element(template, value):
    """Format `template` with the HTML-escaped value, or return an empty string for None."""
    return "" if value is None else template.format(escape(value).replace("\n", "<br>"))


def render_forum_listing(*links):
    """Render a board listing. Each link is an href or an (href, row class) pair."""
    rows = ""
    for href, row_class in (
        link if isinstance(link, tuple) else (link, None) for link in links
    ):
        rows += "<tr" + _render_element(' class="{}"', row_class) + ">"
        rows += f'<td class="pl14"><a class="bsubject" href="{escape(href)}">post</a></td></tr>'
    return f'<table id="boardlist"><tbody>{rows}</tbody></table>'


def render_news_listing(*hrefs):
    items = "".join(
        f'<li><div><div class="sa_text"><a href="{escape(href)}">story</a></div></div></li>'
        for href in hrefs
    )
    return f'<div class="section_latest"><div><div><div><ul>{items}</ul></div></div></div></div>'


def render_forum_page(
    title="T", posted_at="2024.02.17 09:00", content="B", comments=()
):
    """Render a post page with (author, time, text) comments, omitting fields that are None."""
    items = "".join(
        "<li><dl><dt>"
        + _render_element('<span class="name">{}</span>', author)
        + _render_element('<span class="date">{}</span>', time)
        + f"</dt>{_render_element('<dd>{}</dd>', text)}</dl></li>"
        for author, time, text in comments
    )
    return (
        '<div class="writerProfile"><dl>'
        + ("" if title is None else f'<dt title="{escape(title)}">shortened</dt>')
        + _render_element(
            '<dd><span class="countGroup">views 12 | {}</span></dd>', posted_at
        )
        + "</dl></div>"
        + _render_element('<div class="bodyCont">{}</div>', content)
        + f'<div class="commenticontype"><div><ul class="basiclist">{items}</ul></div></div>'
    )


def render_news_page(
    title="T", posted_at="2024.02.17. 오후 3:05", content="B", comment_link=True
):
    link = (
        '<div class="media_end_head_info_variety_cmtcount _COMMENT_HIDE"><a>2</a></div>'
    )
    return (
        _render_element(
            '<div class="media_end_head_title"><h2><span>{}</span></h2></div>', title
        )
        + _render_element(
            '<div class="media_end_head_info_datestamp_bunch"><span>{}</span></div>',
            posted_at,
        )
        + (link if comment_link else "")
        + _render_element('<div class="newsct_article _article_body">{}</div>', content)
    )


def render_news_comment_view(comments):
    return "".join(
        '<div class="u_cbox_comment_box u_cbox_type_profile">'
        + _render_element('<span class="u_cbox_nick">{}</span>', author)
        + _render_element('<span class="u_cbox_date">{}</span>', time)
        + _render_element('<span class="u_cbox_contents">{}</span>', text)
        + "</div>"
        for author, time, text in comments
    )
