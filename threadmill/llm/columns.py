"""Column expressions shared by several operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    try_element_at,
)

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"

_RUNNING_TOTAL_BLOCK_SIZE = 256


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it.

    Spark does not eliminate common subexpressions inside lambda functions.
    """
    return transform(array(value), lambda x: body(x))[0]


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum an array, optionally applying `func` to each element first."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))


def _running_totals_from(initial_value: Column, values: Column) -> Column:
    return aggregate(
        values,
        array(initial_value).cast("array<long>"),
        lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        lambda acc: F.slice(acc, 2, size(acc)),
    )


def running_totals(values: Column) -> Column:
    """Return the inclusive cumulative sum of an array.

    Each append copies the array, so long arrays are summed in blocks.
    """

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_RUNNING_TOTAL_BLOCK_SIZE))
        return transform(
            starts, lambda start: F.slice(values, start, _RUNNING_TOTAL_BLOCK_SIZE)
        )

    def append_block_totals(acc: Column, block: Column) -> Column:
        last_total = coalesce(try_element_at(acc, lit(-1)), lit(0))
        return concat(acc, _running_totals_from(last_total, block))

    return aggregate(
        let(values, split_into_blocks), array().cast("array<long>"), append_block_totals
    )


def columns_except(df: DataFrame, names: list[str]) -> list[Column]:
    """Return the columns of `df` that do not conflict with any of `names`."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.drop(*names).columns]


def with_derived_columns(
    df: DataFrame, shared_expr: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add the columns that `derive` computes from one expensive `shared_expr`.

    The expression is wrapped in a generator so that downstream filters do not re-evaluate it.
    """
    temp_col = "_" * (max(map(len, df.columns)) + 1)
    derived_cols = derive(col(temp_col))
    return df.withColumn(temp_col, explode(array(shared_expr))).select(
        *columns_except(df, list(derived_cols)),
        *(expr.alias(name) for name, expr in derived_cols.items()),
    )
