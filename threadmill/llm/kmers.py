"""NumPy routines for substring deduplication: extracting and compacting De Bruijn graph edges.

An edge is a window of `k` words that connects its first `k - 1` words to its last `k - 1`. Its
minimizer is the minimum hash of the shorter n-grams it contains, so identical edges have the same
minimizer and about a dozen consecutive edges share one. Each such run is shuffled as a single row.
Within a minimizer group, an edge is identified by the offset of that n-gram and a short hash label.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from threadmill.llm.batches import (
    to_binary_array,
    get_binary_buffers,
    expand_ranges,
    find_group_starts,
)

# An odd multiplier and its inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_SPANS_PER_CHUNK = 4096


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> 32)) * np.uint64(_HASH_BASE)
    return values ^ (values >> 32)


def _hash_ngrams(word_hashes: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Return rolling hashes of all n-grams for each of `lengths`, using shared prefix sums."""
    powers, inverses = (
        np.cumprod(np.full(len(word_hashes), base, np.uint64))
        for base in (_HASH_BASE, _HASH_BASE_INVERSE)
    )
    sums = np.insert(np.cumsum(word_hashes * powers), 0, 0)
    return [
        _mix_bits((sums[n:] - sums[:-n]) * inverses[: len(sums) - n]) for n in lengths
    ]


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the first minimum in each sliding window of `width` values."""
    windows = sliding_window_view(values, width)
    chunks = np.array_split(windows, 1 + len(windows) // _SPANS_PER_CHUNK)
    return np.concatenate([chunk.argmin(axis=1) for chunk in chunks])


@dataclass(frozen=True)
class EdgeLabeler:
    """Labels each sliding window of `window` words with a truncated hash.

    Shorter labels reduce shuffle size but collide more often. Collisions add verification work
    without affecting accuracy.
    """

    window: int
    label_bytes: int = 2

    def __post_init__(self) -> None:
        if self.window < 1 or self.label_bytes not in (1, 2, 4):
            raise ValueError("A window needs a word, and a label 1, 2 or 4 bytes.")

    def runs(self, texts: list[bytes]) -> tuple[np.ndarray, dict[str, object]]:
        """Split `texts` into runs, returning each run's text index and the run columns.

        The columns are `minimizer`, `start` (word offset of the first edge), `lead` (offset of the
        minimizer within that edge) and `labels` (one per edge in the run).
        """
        words = [text.split() for text in texts]
        lengths = np.array([len(text_words) for text_words in words])
        padded = chain(*words, [b""] * self.window)
        ngram_size = max(1, self.window // 4)
        ngram_hashes, edge_hashes = _hash_ngrams(
            np.fromiter(map(xxh3_64_intdigest, padded), np.uint64),
            ngram_size,
            self.window,
        )
        text_starts = np.cumsum(lengths) - lengths
        n_windows = np.maximum(lengths - self.window + 1, 0)
        text_idx, position = expand_ranges(text_starts, text_starts + n_windows)
        minimizer_offset = _sliding_argmin(ngram_hashes, self.window - ngram_size + 1)[
            position
        ]
        run_starts = find_group_starts(position + minimizer_offset)
        labels = edge_hashes[position].astype(f"u{self.label_bytes}")
        return text_idx[run_starts], {
            "minimizer": ngram_hashes[(position + minimizer_offset)[run_starts]].view(
                np.int64
            ),
            "start": (position - text_starts[text_idx])[run_starts],
            "lead": minimizer_offset[run_starts],
            "labels": to_binary_array(labels, np.append(run_starts, len(labels))),
        }

    def segments(self, runs: pa.RecordBatch) -> tuple[np.ndarray, dict[str, object]]:
        """Compact repeated edges into segments.

        `runs` must contain complete minimizer groups, sorted by minimizer. An edge is merged with
        its predecessor if the two always occur together.

        Returns the run index of each segment occurrence, and the columns `segment`, `start`,
        `n_edges` and `coverage` (the segment's occurrence count).
        """
        minimizer, start, lead = (
            runs[name].to_numpy() for name in ("minimizer", "start", "lead")
        )
        labels, offsets = get_binary_buffers(runs["labels"], f"u{self.label_bytes}")
        _, bucket, n_runs = np.unique(
            minimizer, return_inverse=True, return_counts=True
        )
        is_singleton = n_runs[bucket] == 1
        run_idx, label_idx = expand_ranges(
            offsets[:-1], np.where(is_singleton, offsets[:-1], offsets[1:])
        )
        edge_offset = label_idx - offsets[run_idx]
        label_bits = 8 * self.label_bytes
        edge_key = (lead[run_idx] - edge_offset) << label_bits | labels[label_idx]
        edge_id, coverage = _factorize_with_counts(
            (bucket[run_idx] * self.window << label_bits) + edge_key
        )

        prev_edge_id = np.where(edge_offset > 0, np.roll(edge_id, 1), -1)
        _, n_transitions = _factorize_with_counts(prev_edge_id * len(edge_id) + edge_id)
        extends_segment = (
            (edge_offset > 0)
            & (n_transitions == coverage)
            & (np.roll(coverage, 1) == coverage)
        )
        segment_starts = np.flatnonzero(~extends_segment)
        n_edges = np.diff(segment_starts, append=len(edge_id))
        is_repeated = coverage[segment_starts] > 1
        segment_starts = segment_starts[is_repeated]
        segment = minimizer[run_idx[segment_starts]] ^ _mix_bits(
            edge_key[segment_starts].view(np.uint64)
        ).view(np.int64)
        return run_idx[segment_starts], {
            "segment": segment,
            "start": start[run_idx[segment_starts]] + edge_offset[segment_starts],
            "n_edges": n_edges[is_repeated],
            "coverage": coverage[segment_starts],
        }


def _factorize_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's index among the distinct values and its occurrence count."""
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    return codes, counts[codes]
