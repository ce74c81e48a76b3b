"""Column expressions for text. "Whitespace" always means Unicode whitespace."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    replace,
    substring_index,
    transform,
    when,
)

from threadmill.functions.markup import WHITE_SPACE

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
# Latin letters, Hangul compatibility jamo and precomposed Hangul syllables never change under NFC.
_NFC_CANDIDATE_PATTERN = r"[^\x00-\u02ff\u3131-\u318e\uac00-\ud7a3]"


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, it is pushed down to the scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def trim_space(text: Column | str) -> Column:
    """`text` without leading and trailing white space."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column | str) -> Column:
    """Return a predicate matching values that are neither null nor blank."""
    return trim_space(text) != ""


def last_segment(text: Column | str) -> Column:
    """Return the trimmed text after the last `|`, or the whole trimmed text if there is none."""
    return trim_space(substring_index(text, "|", -1))


def remove_newlines(text: Column | str) -> Column:
    """Remove line feeds without inserting a separator, matching how bodies are stored."""
    return replace(text, lit("\n"))


def words(text: Column | str) -> Column:
    """Tokenize `text` into lower-case runs of letters and decimal digits, keeping order and duplicates."""
    return transform(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0), lambda word: lower(word)
    )


def normalize_nfc(text: Column | str) -> Column:
    """Normalize `text` to Unicode NFC.

    Spark has no built-in for this, so a pandas UDF is used. Only the rare values that could change
    are sent to Python.
    """

    @pandas_udf("string")
    def nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    text_col = col(text) if isinstance(text, str) else text
    return coalesce(
        nfc(when(text_col.rlike(_NFC_CANDIDATE_PATTERN), text_col)), text_col
    )
