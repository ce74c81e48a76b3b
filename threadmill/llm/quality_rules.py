"""Line-level cleaning: drop lines that violate a rule, then reject documents that lost too much text.

Runs as a single projection of built-in functions, with no shuffle or Python UDFs.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from threadmill.llm.columns import (
    WHITE_SPACE,
    let,
    text_or_empty,
    total,
    with_derived_columns,
    words,
)
from threadmill.runtime import spread

SYMBOLS = "#*$%&|<>"
# Characters that separate menu or breadcrumb entries.
MENU_SEPARATORS = "|>»›·•"
# Common web page boilerplate phrases, in lowercase.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)

_SENTENCE_END_PATTERN = rf"""[.!?…]["'”’»)\]]*+(?![^{WHITE_SPACE}])|[。！？]"""
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityThresholds:
    """Line-level and document-level quality thresholds.

    Attributes:
        max_marks_per_word: Maximum symbols and exclamation marks per word in a line. Two per line
            are always allowed. A line must also contain sentence-ending punctuation.
        max_separators_per_word: Lines above this ratio with at least two menu separators are navigation.
        max_boilerplate_words: Lines with more words than this are exempt from the `boilerplate` check.
        max_lost_percent: Maximum percentage of a document's word characters that may be removed.
    """

    max_marks_per_word: float = 0.5
    max_separators_per_word: float = 0.15
    max_boilerplate_words: int = 30
    boilerplate: tuple[str, ...] = BOILERPLATE
    max_lost_percent: int = 40
    min_words: int = 50
    max_repeat_percent: int = 50


def _count_characters(characters: str, text: Column) -> Column:
    return regexp_count(text, lit(f"[{re.escape(characters)}]"))


def _first_violation(
    line: Column, n_words: Column, n_symbols: Column, rules: QualityThresholds
) -> Column:
    """Return the first rule that a line violates, or null. Blank lines always pass."""
    is_navigation = _count_characters(MENU_SEPARATORS, line) > greatest(
        n_words * rules.max_separators_per_word, lit(1)
    )
    phrases = array(*map(lit, rules.boilerplate)).cast("array<string>")
    is_boilerplate = (n_words <= rules.max_boilerplate_words) & let(
        lower(line),
        lambda lower_line: exists(phrases, lambda phrase: lower_line.contains(phrase)),
    )
    n_exclamations = octet_length(line) - octet_length(replace(line, lit("!")))
    is_noisy = n_symbols + n_exclamations > greatest(
        n_words * rules.max_marks_per_word, lit(2)
    )
    return (
        when(n_words == 0, None)
        .when(is_navigation, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_noisy | ~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
    )


def _evaluate_line(line: Column, rules: QualityThresholds) -> Column:
    line_stats = struct(
        words(line).alias("words"), _count_characters(SYMBOLS, line).alias("n_symbols")
    )
    return let(
        line_stats,
        lambda stats: struct(
            line.alias("text"),
            stats.words.alias("words"),
            stats.n_symbols.alias("n_symbols"),
            length(concat_ws("", stats.words)).alias("word_chars"),
            _first_violation(line, size(stats.words), stats.n_symbols, rules).alias(
                "fault"
            ),
        ),
    )


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the `values` whose `key` occurs more than once. Their sort order must follow that key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)


def _count_repeated_trigram_words(all_words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting integers is much cheaper than sorting strings, so trigrams are first sorted by a hash
    with their position packed into the low bits. Only those that share a hash are compared in full.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [get(all_words, start + i) for i in range(3)]

    def pack_hash_and_position(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), _POSITION_BITS).bitwiseOR(start)

    def resolve_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("phrase"), start.alias("start")
        )

    candidates = _filter_duplicates_by_key(
        transform(all_words, pack_hash_and_position),
        lambda packed: shiftright(packed, _POSITION_BITS),
    )
    repeated = _filter_duplicates_by_key(
        transform(candidates, resolve_trigram), lambda gram: gram.phrase
    )
    covered_positions = transform(
        repeated, lambda gram: array(*(gram.start + i for i in range(3)))
    )
    return size(array_distinct(flatten(covered_positions)))


def _summary(lines: Column) -> Column:
    nonblank_lines = F.filter(lines, lambda line: line.word_chars > 0).text
    valid_lines = F.filter(lines, lambda line: line.fault.isNull())
    removed_lines = F.filter(lines, lambda line: line.fault.isNotNull())
    counts = {
        "n_words": total(lines.words, size),
        "word_chars": total(lines.word_chars),
        "n_symbols": total(lines.n_symbols),
        "n_dup_lines": size(nonblank_lines) - size(array_distinct(nonblank_lines)),
        "n_repeat_words": let(flatten(lines.words), _count_repeated_trigram_words),
        "lost_chars": total(removed_lines.word_chars),
    }
    violations = transform(
        removed_lines, lambda line: line.dropFields("words", "n_symbols", "word_chars")
    )
    return struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        violations.alias("removed_lines"),
        concat_ws("\n", valid_lines.text).alias("clean_text"),
    )


def clean_lines(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add each document's `clean_text`, its `removed_lines` with their violations, and a `kept` flag.

    Also adds these metrics of the original text: `n_words`; `word_chars`, the code points in words;
    `n_symbols`; `n_dup_lines`, the nonblank lines that duplicate an earlier one; `n_repeat_words`,
    the words in repeated trigrams; and `lost_chars`, the part of `word_chars` that was removed.
    `base_failed` flags texts that are too short or repetitive before cleaning, including null and
    empty ones. All others are `kept` unless cleaning removed too much. Rows are evaluated
    independently, so duplicate rows get identical results.

    Texts may be of any length. Empty input gives empty output. Existing output columns are overwritten.
    """

    def build_output_columns(summary: Column) -> dict[str, Column]:
        base_failed = (summary.n_words < rules.min_words) | (
            100 * summary.n_repeat_words > rules.max_repeat_percent * summary.n_words
        )
        is_kept = ~base_failed & (
            100 * summary.lost_chars <= rules.max_lost_percent * summary.word_chars
        )
        count_columns = [
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ]
        return {
            **{name: summary[name] for name in count_columns},
            "base_failed": base_failed,
            "kept": is_kept,
            **{
                name: summary[name]
                for name in ["lost_chars", "removed_lines", "clean_text"]
            },
        }

    lines = transform(
        split(text_or_empty(), "\n"), lambda line: _evaluate_line(line, rules)
    )
    return with_derived_columns(
        spread(docs), let(lines, _summary), build_output_columns
    )
