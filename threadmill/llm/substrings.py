"""Remove repeated passages from a corpus by compacting its De Bruijn graph.

1. Every window of words is an edge. Runs of edges are shuffled by their minimizer, and each task
   compacts the repeated ones into segments (Chikhi, Limasset and Medvedev, "Compacting de Bruijn
   graphs from sequencing data quickly and in low memory", 2016).
2. A join with the graph's branch points merges the segments into nonbranching paths.
3. Each path is mapped back to its spans in the source texts, and the words there are hashed. Only
   spans whose digest occurs more than once count, so label collisions do not affect the result.

The graph shuffles a few bytes per word, and only texts that contain a path are ever shuffled.
"""

import re
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lag,
    last,
    lead,
    lit,
    pmod,
    sort_array,
    struct,
)

from threadmill.llm.batches import (
    Batches,
    as_bytes,
    map_batches,
    slice_batches,
    rebatch_by_group,
    with_arrow_columns,
)
from threadmill.llm.columns import columns_except
from threadmill.llm.kmers import EdgeLabeler
from threadmill.operators.membership import (
    adaptive_lookup,
    prefilter,
    prefiltered_lookup,
)
from threadmill.runtime import (
    keeps_only_result,
    materialize,
    materialize_measured,
    spread,
)

# The checksum distinguishes different texts that share an id.
_TEXT_KEY = ["text_id", "checksum"]
_POSITION_SCHEMA = "text_id long, checksum int, start int"
_OUTPUT_COLUMNS = ["text", "n_words", "n_removed", "removed"]
_TEXT_SAMPLE_MODULUS = 16
_WORD_AND_SPACE = re.compile(rb"\A\s*\S+\s*|\S+\s*")


def _with_text_key(
    batch: pa.RecordBatch, indices: object, columns: dict[str, object]
) -> dict[str, object]:
    indices = pa.array(indices, pa.int64())
    return {name: batch[name].take(indices) for name in _TEXT_KEY} | columns


def _extract_minimizer_runs(texts: DataFrame, edges: EdgeLabeler) -> DataFrame:
    def extract_runs(batches: Batches) -> Iterator[dict[str, object]]:
        for batch in slice_batches(batches, "text"):
            yield _with_text_key(batch, *edges.runs(as_bytes(batch["text"])))

    return map_batches(
        texts,
        extract_runs,
        f"{_POSITION_SCHEMA}, minimizer long, lead int, labels binary",
    )


def _find_repeated_segments(
    texts: DataFrame, edges: EdgeLabeler, max_runs: int
) -> DataFrame:
    """Find every occurrence of each segment of repeated edges.

    To avoid skew, runs whose minimizer is a hot key are not co-located. They pass through with a
    null segment id, and their windows are verified individually. Both routes are exact, so hot keys
    can be estimated from a sample.
    """
    sample = texts.filter(pmod(F.hash("text_id"), lit(_TEXT_SAMPLE_MODULUS)) == 0)
    hot_keys = (
        _extract_minimizer_runs(sample, edges)
        .groupBy("minimizer")
        .agg((count("*") * _TEXT_SAMPLE_MODULUS > max_runs).alias("is_crowded"))
        .filter("is_crowded")
    )
    runs = adaptive_lookup(
        _extract_minimizer_runs(texts, edges), hot_keys, ["minimizer"], "left"
    ).selectExpr(
        *_TEXT_KEY,
        "start",
        "lead",
        "labels",
        "IF(is_crowded, xxhash64(text_id, start), minimizer) AS minimizer",
        "is_crowded IS TRUE AS is_crowded",
    )

    def compact(batches: Batches) -> Iterator[dict[str, object]]:
        for batch in rebatch_by_group(batches, ["minimizer"]):
            if len(grouped_runs := batch.filter(pc.invert(batch["is_crowded"]))):
                yield _with_text_key(grouped_runs, *edges.segments(grouped_runs))
            if len(hot_runs := batch.filter(batch["is_crowded"])):
                n_edges = pc.divide(
                    pc.binary_length(hot_runs["labels"]), edges.label_bytes
                )
                null_columns = dict.fromkeys(
                    ["segment", "coverage"], pa.nulls(len(hot_runs))
                )
                yield {c: hot_runs[c] for c in [*_TEXT_KEY, "start"]} | {
                    "n_edges": n_edges
                } | null_columns

    by_minimizer = runs.repartition("minimizer").sortWithinPartitions("minimizer")
    return map_batches(
        by_minimizer,
        compact,
        f"{_POSITION_SCHEMA}, n_edges int, segment long, coverage int",
    )


def _find_nonbranching_paths(segments: DataFrame) -> DataFrame:
    """Find every occurrence of each nonbranching `path`, identified by its first segment.

    Each occurrence covers the whole path within one text. Once the branch points are known, paths
    of any length can therefore be resolved independently per text, without iteration.
    """
    text_window = Window.partitionBy(*_TEXT_KEY).orderBy("start")
    previous_segment = lag(struct("segment", "start", "n_edges", "coverage")).over(
        text_window
    )
    extends_previous = (
        "before.start + before.n_edges = start AND before.coverage = coverage"
    )
    transitions = materialize(
        segments.withColumn("before", previous_segment)
        .filter("NOT before.start <=> start")
        .withColumn("previous", expr(f"IF({extends_previous}, before.segment, NULL)"))
        .drop("before", "coverage")
    )
    has_multiple_predecessors = (
        "min(previous) != max(previous) OR count(previous) NOT IN (0, count(*))"
    )
    branch_points = (
        transitions.filter("segment IS NOT NULL")
        .groupBy("segment")
        .agg(expr(has_multiple_predecessors).alias("is_fork"))
        .filter("is_fork")
    )
    path_head = expr(
        "IF(previous IS NULL OR is_fork, struct(segment AS path, start), NULL)"
    )
    return (
        adaptive_lookup(transitions, branch_points, ["segment"], "left")
        .select(*_TEXT_KEY, "start", "n_edges", path_head.alias("head"))
        .withColumn("head", last("head", ignorenulls=True).over(text_window))
        .groupBy(*_TEXT_KEY, "head.path", "head.start")
        .agg(F.sum("n_edges").cast("int").alias("n_edges"))
    )


def _group_spans_by_text(spans: DataFrame, *fields: str) -> DataFrame:
    return spans.groupBy(*_TEXT_KEY).agg(collect_list(struct(*fields)).alias("spans"))


def _compute_span_digests(batches: Batches, window: int) -> Iterator[dict[str, object]]:
    for batch in slice_batches(batches, "text"):
        records = []
        for row_index, (text, spans) in enumerate(
            zip(as_bytes(batch["text"]), batch["spans"])
        ):
            words = text.split()
            for path, span_start, length in zip(
                *(f.to_pylist() for f in spans.values.flatten())
            ):
                n_edges = 1 if path is None else length
                for start in range(span_start, span_start + length, n_edges):
                    digest = sha256(
                        b" ".join(words[start : start + n_edges + window - 1])
                    ).digest()
                    records.append((row_index, path, start, n_edges, digest))
        row_indices, *columns = zip(*records)
        yield _with_text_key(
            batch,
            row_indices,
            dict(zip(["path", "start", "n_edges", "digest"], columns)),
        )


def _find_false_positives(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return candidate spans whose words match no other span. Spans with no path are checked per window."""
    candidate_texts = prefilter(texts, candidates, ["text_id"]).join(
        candidates, _TEXT_KEY
    )
    schema = f"{_POSITION_SCHEMA}, n_edges int, path long, digest binary"
    digests = map_batches(
        candidate_texts, partial(_compute_span_digests, window=window), schema
    )
    span_aggs = (F.min(name).alias(name) for name in digests.drop("digest").columns)
    digest_counts = digests.groupBy("digest").agg(
        count("*").alias("n_places"), *span_aggs
    )
    return digest_counts.filter("n_places = 1").drop("digest", "n_places")


def _merge_covered_ranges(
    candidates: DataFrame, false_positives: DataFrame, window: int
) -> DataFrame:
    """Return the maximal word ranges covered by edges in `candidates` but not in `false_positives`."""
    text_window = Window.partitionBy(*_TEXT_KEY).orderBy("start")
    return (
        candidates.withColumn("change", lit(1))
        .unionByName(false_positives.withColumn("change", lit(-1)))
        .repartition(*_TEXT_KEY)
        .selectExpr(
            *_TEXT_KEY,
            "stack(2, start, change, start + n_edges, -change) AS (start, change)",
        )
        .groupBy(*_TEXT_KEY, "start")
        .agg(F.sum("change").alias("change"))
        .withColumn("depth", F.sum("change").over(text_window))
        .withColumn("end", lead("start").over(text_window) + window - 1)
        .filter("depth > 0")
        .withColumn("is_apart", col("start") > lag("end").over(text_window))
        .withColumn("range", count_if("is_apart").over(text_window))
        .groupBy(*_TEXT_KEY, "range")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


@keeps_only_result
def _find_repeated_ranges(
    texts: DataFrame, edges: EdgeLabeler, max_runs: int
) -> DataFrame:
    fields = ["path", "start", "n_edges"]
    candidates = materialize(
        _group_spans_by_text(
            _find_nonbranching_paths(
                _find_repeated_segments(spread(texts), edges, max_runs)
            ),
            *fields,
        )
    )
    paths = candidates.select(*_TEXT_KEY, inline("spans"))
    false_positives, metrics = materialize_measured(
        _find_false_positives(texts, candidates, edges.window),
        n_long="count_if(n_edges > 1)",
    )
    if metrics["n_long"]:
        # A false-positive edge at the end of a repeated path changes its digest, so recheck each window.
        failed_paths = false_positives.filter("n_edges > 1").select("path").distinct()
        recheck_spans = adaptive_lookup(paths, failed_paths, ["path"]).withColumn(
            "path", expr("bigint(NULL)")
        )
        unique_windows = _find_false_positives(
            texts,
            materialize(_group_spans_by_text(recheck_spans, *fields)),
            edges.window,
        )
        false_positives = false_positives.filter("n_edges = 1").unionByName(
            unique_windows
        )
    ranges = _group_spans_by_text(
        _merge_covered_ranges(paths, false_positives, edges.window), "start", "end"
    )
    return ranges.select(*_TEXT_KEY, sort_array("spans").alias("removed"))


def _remove_ranges(texts: pa.Array, removed: pa.Array) -> dict[str, object]:
    output_texts = as_bytes(texts)
    n_words = []
    n_removed = np.zeros(len(texts), np.int64)
    for row_index, (text, ranges) in enumerate(zip(output_texts, removed.to_pylist())):
        words = _WORD_AND_SPACE.findall(text) if ranges else text.split()
        n_words.append(len(words))
        if ranges:
            bounds = [
                0,
                *(bound for span in ranges for bound in span.values()),
                len(words),
            ]
            retained_chunks = [
                words[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            ]
            output_texts[row_index] = b"".join(map(b"".join, retained_chunks))
            n_removed[row_index] = len(words) - sum(map(len, retained_chunks))
    text = pa.array(output_texts, pa.binary()).view(pa.string())
    return {"text": text, "n_words": n_words, "n_removed": n_removed}


def remove_repeats(
    docs: DataFrame, window: int = 35, max_runs: int = 50_000, label_bytes: int = 2
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that occurs more than once in the corpus.

    All occurrences are removed, including the first, both within and across documents. Duplicate
    rows count as repeats of each other, and texts shorter than the window are unchanged. Words are
    removed with their trailing whitespace, and null texts become empty. Ids may be null or
    duplicated. The columns `n_words`, `n_removed` and `removed` (the `(start, end)` word ranges)
    refer to the input text.

    Texts may be of any length. Empty input gives empty output. Existing output columns are overwritten.

    Args:
        max_runs: Approximate limit on the runs of one minimizer sent to a single task.
        label_bytes: Bytes shuffled per edge. Neither setting changes the result.
    """
    passthrough_columns = columns_except(docs, _OUTPUT_COLUMNS)
    texts = docs.select(
        expr("coalesce(try_cast(doc_id AS long), xxhash64(doc_id, text)) AS text_id"),
        F.hash("text").alias("checksum"),
        "text",
        struct(*passthrough_columns).alias("others"),
    )
    ranges = _find_repeated_ranges(
        texts.drop("others"), EdgeLabeler(window, label_bytes), max_runs
    )
    texts_with_ranges = prefiltered_lookup(texts, ranges, _TEXT_KEY).withColumn(
        "removed", coalesce("removed", array())
    )
    schema = "text string, n_words long, n_removed long"
    return with_arrow_columns(
        texts_with_ranges, ["text", "removed"], _remove_ranges, schema
    ).select("others.*", *_OUTPUT_COLUMNS)
