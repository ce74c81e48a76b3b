"""Row filtering and ranking helpers shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode


def where_known(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column and keep the rows where it is not null.

    A plain filter would be pushed down below earlier aggregations and evaluate the expression again
    for every input row. Using a generator blocks predicate pushdown, so it is evaluated only once.
    """
    return rows.withColumn(name, explode(array(value))).filter(f"`{name}` IS NOT NULL")


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the top `n` rows of each group, with their one-based row number as `place`.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    other_cols = [name for name in rows.columns if name not in group_cols]
    return rows.select(*group_cols, row_number.alias("place"), *other_cols).filter(
        col("place") <= n
    )
