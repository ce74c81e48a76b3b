"""Render conversations for training and validate the output with a round-trip parse.

    conversation = turn*
    turn         = START role "\\n" text END "\\n"

Each turn is first rendered verbatim, then with progressively more escaping until the parser
recovers it exactly. This leaves ordinary text unchanged and prevents text from injecting a turn.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    count,
    expr,
    floor,
    least,
    lit,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from threadmill.operators.membership import adaptive_lookup
from threadmill.runtime import materialize_measured

Turn = tuple[str, str]

_RENDERED_SCHEMA = "formatted string, loss_spans array<struct<start: int, end: int>>"


class ChatParseError(ValueError):
    """Raised when text cannot be parsed as a sequence of turns."""


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, additional `reserved` strings, and the roles included in the training loss.

    A control string is escaped by replacing its first character with a reference such as `&#60;`.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|startoftext|>", "<|endoftext|>")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^&#;\d\n][^&\n]*", control) for control in self._controls
        ):
            raise ValueError(
                "A control string must not look like an escape or break a line."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.end, *self.reserved

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._controls)))

    @cached_property
    def _escape(self) -> re.Pattern:
        codepoints = sorted({ord(token[0]) for token in (*self._controls, "&", "\n")})
        return re.compile(f"&#({'|'.join(map(str, codepoints))});")

    def unescape(self, text: str) -> str:
        return self._escape.sub(lambda match: chr(int(match[1])), text)

    def parse(self, formatted: str) -> Iterator[Turn]:
        """Yield the role and text of each turn, parsing left to right without backtracking."""
        pos = 0
        while pos < len(formatted):
            role_start = pos + len(self.start)
            end_match = self._control.search(formatted, role_start)
            if not (formatted.startswith(self.start, pos) and end_match):
                raise ChatParseError(f"No whole turn begins at {pos}.")
            role, newline, text = formatted[role_start : end_match.start()].partition(
                "\n"
            )
            if not (
                newline and formatted.startswith(f"{self.end}\n", end_match.start())
            ):
                raise ChatParseError(
                    f"The turn at {pos} lacks its role line or its end."
                )
            yield self.unescape(role), self.unescape(text)
            pos = end_match.start() + len(self.end) + 1

    def _spellings(self, role: str, text: str) -> Iterator[Turn]:
        """Yield the turn verbatim, with control strings escaped, then with literal escapes too."""
        yield role, text
        for unsafe_pattern in (
            self._control.pattern,
            f"{self._control.pattern}|{self._escape.pattern}",
        ):
            yield tuple(
                re.sub(
                    f"(?s)(?={pattern}).", lambda match: f"&#{ord(match[0])};", value
                )
                for pattern, value in [
                    (f"{unsafe_pattern}|\n", role),
                    (unsafe_pattern, text),
                ]
            )

    def _reads_as(self, formatted: str, turns: list[Turn]) -> bool:
        try:
            return list(self.parse(formatted)) == turns
        except ChatParseError:
            return False

    def render(self, turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text of `turns` and its loss spans as code point offsets."""
        rendered_turns, loss_spans, offset = [], [], 0
        for turn in turns:
            for role, text in self._spellings(*turn):
                header = f"{self.start}{role}\n"
                rendered_turn = f"{header}{text}{self.end}\n"
                if self._reads_as(rendered_turn, [turn]):
                    break
            if turn[0] in self.loss_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(text))
                )
            rendered_turns.append(rendered_turn)
            offset += len(rendered_turn)
        formatted = "".join(rendered_turns)
        if not self._reads_as(formatted, turns):
            raise ChatParseError(
                "The template's markers overlap, so no escape keeps turns apart."
            )
        return formatted, loss_spans


def _renumber_tied_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Renumber turns in conversations where tied turn numbers would produce an oversized part."""
    block_counts_df = turns.groupBy(
        "conv_id", floor(col("turn") / turns_per_part)
    ).count()
    skewed_ids_df = (
        block_counts_df.where(col("count") > 2 * turns_per_part)
        .select("conv_id")
        .distinct()
    )
    skewed_ids_df, metrics = materialize_measured(skewed_ids_df, n="count(*)")
    if not metrics["n"]:
        return turns
    flagged_df = adaptive_lookup(
        turns, skewed_ids_df.withColumn("is_tied", lit(True)), ["conv_id"], "left"
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    renumbered_df = (
        flagged_df.where("is_tied")
        .groupBy(*turns.columns)
        .count()
        .withColumn("stop", F.sum("count").over(turn_window))
        .withColumn(
            "start",
            expr(f"explode(sequence(stop - count, stop - 1, {turns_per_part}))"),
        )
        .repartition("conv_id", "start")
        .withColumn("stop", least("stop", col("start") + turns_per_part))
        .withColumn("turn", expr("explode(sequence(start, stop - 1))"))
    )
    unchanged_df = flagged_df.where("is_tied IS NULL")
    return unchanged_df.select(*turns.columns).union(
        renumbered_df.select(*turns.columns)
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 512
) -> DataFrame:
    """Render turns into rows of `(conv_id, part, n_parts, n_turns, formatted, loss_spans)`.

    The input is `(conv_id, turn, role, text)`. Each conversation produces one row, unless its turn
    numbers span several blocks of `turns_per_part`. It is then split into parts 1 to `n_parts`,
    which are rendered by separate tasks and concatenate to the full conversation. A null role or
    text is treated as empty, and all null ids form one conversation. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows are kept as repeated turns.

    Supports texts of any length and empty input. Other columns are ignored.
    """
    rendered_schema = StructType.fromDDL(_RENDERED_SCHEMA)
    arrow_type = to_arrow_type(rendered_schema)

    @arrow_udf(rendered_schema)
    def render(parts: pa.Array) -> pa.Array:
        turn_lists = (
            [(row["role"], row["text"]) for row in part.as_py()] for part in parts
        )
        return pa.array(map(template.render, turn_lists), arrow_type)

    sanitized_cols = (
        f"make_valid_utf8(coalesce({name}, '')) AS {name}" for name in ("role", "text")
    )
    # A struct key makes the join null-safe while reusing the partitioning from the aggregation.
    keyed_df = _renumber_tied_turns(
        turns.selectExpr("conv_id", "turn", *sanitized_cols), turns_per_part
    ).withColumn(
        "key", expr(f"struct(conv_id, floor(turn / {turns_per_part}) AS block)")
    )
    conversation_window = Window.partitionBy("key.conv_id")
    block_window = conversation_window.orderBy(asc_nulls_last("key.block"))
    part_numbers_df = (
        keyed_df.select("key")
        .distinct()
        .withColumn("part", row_number().over(block_window))
        .withColumn("n_parts", F.max("part").over(conversation_window))
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    return (
        keyed_df.groupBy("key")
        .agg(sorted_turns.alias("turns"), count("*").alias("n_turns"))
        .join(part_numbers_df, "key")
        .select(
            "key.conv_id",
            "part",
            "n_parts",
            "n_turns",
            render("turns").alias("rendering"),
        )
        .select("conv_id", "part", "n_parts", "n_turns", "rendering.*")
    )
