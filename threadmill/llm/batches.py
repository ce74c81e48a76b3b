"""Utilities for processing Arrow batches with NumPy in slices of bounded size."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.llm.columns import columns_except

Batches = Iterator[pa.RecordBatch]

DEFAULT_SLICE_SIZE = 1 << 20


def slice_batches(
    batches: Batches, column: str, slice_size: int = DEFAULT_SLICE_SIZE
) -> Batches:
    """Yield slices of whole rows with about `slice_size` bytes or list elements in `column`."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_func(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            [*find_group_starts(end_offsets // slice_size), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return (
        texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False).tolist()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode `texts` to strings, substituting the replacement character for invalid UTF-8."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive `offsets`."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_binary_buffers(
    strings: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of `strings`. This is the inverse of `to_binary_array`."""
    strings = strings.cast(pa.binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def find_group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive rows with equal `keys`."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_start)


def find_group_ends_per_row(*keys: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's group of consecutive equal `keys`."""
    bounds = np.append(find_group_starts(*keys), len(keys[0]))
    return np.repeat(bounds[1:], np.diff(bounds))


def factorize_row_indices(
    indices: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique row `indices` and the position of each input index among them."""
    is_used = np.zeros(n_rows, bool)
    is_used[indices] = True
    return np.flatnonzero(is_used), (np.cumsum(is_used) - 1)[indices]


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand `[start, stop)` ranges into parallel arrays of range indices and values."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(lengths))[range_indices],
    )


def expand_ranges_chunked(
    starts: np.ndarray, stops: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of `expand_ranges` in chunks of about `chunk_size` values."""
    for start, stop in pairwise(
        [*find_group_starts(np.cumsum(stops - starts) // chunk_size), len(starts)]
    ):
        range_indices, values = expand_ranges(starts[start:stop], stops[start:stop])
        yield range_indices + start, values


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch rows so that no group spans batches. Input must be sorted by the numeric `keys`."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_start = find_group_starts(*(combined[key].to_numpy() for key in keys))[-1]
        if last_start:
            yield combined.slice(0, last_start)
        pending = [combined.slice(last_start)]
    yield from pending


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterator[Mapping[str, object]]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields mappings of column name to array or list."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, output_schema)


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Mapping[str, object]],
    schema: str,
    slice_size: int = DEFAULT_SLICE_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to Arrow slices of `input_cols`.

    The first input column must be a string or array; its size determines the rows per slice.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    passthrough_cols = df.drop(*added_schema.names).columns
    input_df = df.select(
        *columns_except(df, added_schema.names),
        *(c for c in input_cols if c not in passthrough_cols),
    )
    input_aliases = [f"_{input_df.columns.index(name)}" for name in input_cols]
    input_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    output_schema = StructType(
        [*input_df.schema.fields[: len(passthrough_cols)], *added_schema]
    )

    def add_columns(batches: Batches) -> Batches:
        for batch in slice_batches(batches, input_aliases[0], slice_size):
            computed = pa.RecordBatch.from_pydict(
                func(*batch.select(input_aliases).columns), arrow_schema
            )
            yield pa.record_batch(
                [*batch.columns[: len(passthrough_cols)], *computed.columns],
                output_schema.names,
            )

    return input_df.mapInArrow(add_columns, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )
