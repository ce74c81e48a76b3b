"""Column expressions for URLs. They operate on raw strings, so a malformed URL never fails a job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
)


def prefix_url(origin: Column | str, href: Column | str) -> Column:
    """Prepend `origin` to `href`. URLs are not resolved, so absolute links are prefixed too."""
    return concat(origin, href)


def fill_day_template(template: Column | str, day_label: Column | str) -> Column:
    """Replace every `{day}` placeholder in a URL or file name template with `day_label`."""
    return replace(template, lit("{day}"), day_label)


def extract_host(url: Column | str) -> Column:
    """Extract the text between the first `://` and the next `/`, or an empty string if there is no `://`."""
    return regexp_extract(url, "://([^/]*)", 1)


def board(url: Column | str) -> Column:
    """Extract the value of the first `board` query parameter, or an empty string if there is none."""
    return regexp_extract(url, r"^[^?#]*\?(?:[^#]*?&)??board=([^&#]*)", 1)


def extract_links(text: Column | str) -> Column:
    """Extract all links from `text`, matching from `https://` up to the next whitespace."""
    return regexp_extract_all(text, lit(r"https://\P{IsWhite_Space}*"), 0)
