"""Column expressions for comment authors."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def is_authored_by(authors: Collection[str]) -> Column:
    """Return whether `c_author` exactly matches one of `authors`. Nulls evaluate to false."""
    if not authors:
        return lit(False)
    return col("c_author").isNotNull() & col("c_author").isin(*authors)
