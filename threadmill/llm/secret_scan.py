"""Detect and redact credentials using known regex patterns and a Markov randomness model.

Both run as a single projection of built-in functions, with no shuffle or Python UDFs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    concat,
    decode,
    encode,
    exists,
    flatten,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from threadmill.llm.columns import (
    let,
    running_totals,
    text_or_empty,
    with_derived_columns,
)
from threadmill.llm.randomness import TOKEN_CHARACTER, RandomnessModel
from threadmill.runtime import spread

# Maps each kind to (regex, minimum secret length). The regex must end with the group capturing the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]{16,})", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"

_END_OFFSET_BITS = 32
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def _find_match_offsets(
    text: Column,
    pattern: str,
    is_secret: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return the start and end, packed into one integer, of each captured group that passes `is_secret`.

    With `whole_matches`, the offsets cover the full match instead of the group.

    Spark does not expose match positions, so end offsets are computed as a cumulative sum of match
    and gap lengths. This only runs for texts that contain a secret.
    """

    def pack_offsets(secret: Column, end: Column) -> Column:
        return shiftleft(end - length(secret), _END_OFFSET_BITS) + end

    def expand_to_match(secret: Column, match: Column) -> Column:
        return when(secret.isNotNull(), match)

    def compute_offsets(secrets: Column) -> Column:
        matches = regexp_extract_all(text, lit(pattern), 0)
        end_deltas = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        span_texts = (
            zip_with(secrets, matches, expand_to_match) if whole_matches else secrets
        )
        offsets = array_compact(
            zip_with(span_texts, running_totals(end_deltas), pack_offsets)
        )
        return when(exists(secrets, isnotnull), offsets).otherwise(array())

    groups = regexp_extract_all(text, lit(pattern), 1)
    return let(
        transform(groups, lambda group: when(is_secret(group), group)), compute_offsets
    )


def _unpack_spans(offsets_by_kind: Column) -> Column:
    kinds = lit([*SECRET_PATTERNS, RANDOM_KIND])

    def unpack_offsets(offsets: Column, rank: Column) -> Column:
        return transform(
            offsets,
            lambda packed: struct(
                shiftright(packed, _END_OFFSET_BITS).cast("int").alias("start"),
                rank.alias("rank"),
                packed.bitwiseAND(2**_END_OFFSET_BITS - 1).cast("int").alias("end"),
            ),
        )

    return transform(
        sort_array(flatten(transform(offsets_by_kind, unpack_offsets))),
        lambda span: struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`: the `(kind, start, end)` span of each secret in the full text, in code points.

    Each of the `SECRET_PATTERNS` is matched independently from left to right, so spans of different
    kinds may overlap. A token of at least `min_length` characters gets the kind `random` if `model`
    scores it at least `min_log_ratio` and no pattern produced the same span. Spans are sorted by
    start, then by kind in declaration order. Null and empty texts have no spans, and duplicate rows
    get identical results.

    An assignment's span covers only its value, which is the part to mask. With `whole_matches` it
    starts at the keyword, so a random-looking value also gets a separate `random` span.

    Texts may be of any length. Empty input gives empty output. Existing output columns are overwritten.
    """
    text = text_or_empty()

    def find_pattern_offsets(pattern: str, min_chars: int) -> Column:
        return _find_match_offsets(
            text, pattern, lambda secret: length(secret) >= min_chars, whole_matches
        )

    random_offsets = _find_match_offsets(
        text,
        f"({TOKEN_CHARACTER}{{{min_length},}}={{0,2}})",
        lambda token: model.log_likelihood_ratio(replace(token, lit("=")))
        >= min_log_ratio,
    )
    offsets_by_kind = let(
        array(*(find_pattern_offsets(*spec) for spec in SECRET_PATTERNS.values())),
        lambda matched: concat(
            matched, array(array_except(random_offsets, flatten(matched)))
        ),
    )
    return with_derived_columns(
        spread(docs), _unpack_spans(offsets_by_kind), lambda spans: {"secrets": spans}
    )


def redacted(text: Column, secrets: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each contiguous range of `text` covered by `secrets` with one `mask`. Null stays null."""

    def extract_gap(utf32: Column, start: Column, end: Column) -> Column:
        # UTF-32 uses four bytes per code point, so seeking to an offset is O(1) for any text length.
        gap_bytes = substr(utf32, 4 * start + 1, 4 * (end - start))
        is_gap = (
            (end > start) | (start == 0) | ((end == start) & (4 * end == length(utf32)))
        )
        return when(is_gap, decode(concat(lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32"))

    # With span starts and ends sorted independently, each unredacted gap runs from an end to the next start.
    gap_starts = concat(array(lit(0)), sort_array(secrets["end"]))
    gap_ends = concat(sort_array(secrets["start"]), array(length(text)))
    gaps = let(
        encode(make_valid_utf8(text), "UTF-32"),
        lambda utf32: zip_with(
            gap_starts, gap_ends, lambda start, end: extract_gap(utf32, start, end)
        ),
    )
    return when(size(secrets) > 0, array_join(gaps, mask)).otherwise(text)
