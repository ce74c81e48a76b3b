"""Extract fields from HTML columns. This is the only daily pipeline step that runs in Python."""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.functions import dom, markup
from threadmill.functions.dom import TagCache
from threadmill.functions.markup import Field, Page

# Serialize the parser modules with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(dom)
cloudpickle.register_pickle_by_value(markup)

BATCH_BYTES = 4 << 20
PIECE_BYTES = 512 << 10

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def extract_fields(pages: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Replace the HTML columns of `pages` with one column per field, keeping the other columns.

    Each page is parsed once, in full, for all fields. A null page is treated as empty, and neither
    malformed HTML nor invalid UTF-8 fails a task.

    Pages and their fields take several times their raw size as Python objects, so each task parses
    them in chunks of about `PIECE_BYTES` and yields each chunk before starting the next. Identical
    pages within a chunk, such as retries and error pages, are parsed only once.

    A worker also holds the current Arrow batch in memory and, briefly, the next one. By default,
    batches grow with the input split, up to 64 MB each. The limit is only configurable per session,
    so this sets it to `BATCH_BYTES` unless it is already set. A larger page still arrives intact.
    """
    if pages.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        pages.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    html_cols = sorted({"html", *(field.view for field in fields.values())})
    other_cols = [name for name in pages.columns if name not in html_cols]
    field_schema = StructType.fromDDL(
        ", ".join(f"`{n}` {field.sql_type}" for n, field in fields.items())
    )
    arrow_schema = to_arrow_schema(field_schema)

    def parse_page(
        sources: tuple[bytes | None, ...], tag_cache: TagCache
    ) -> dict[str, object]:
        parsed_pages = {
            col: Page((source or b"").decode(errors="replace"), tag_cache)
            for col, source in zip(html_cols, sources, strict=True)
            if source is not None or col == "html"
        }
        values = {}
        for name, field in fields.items():
            page = parsed_pages.get(field.view, parsed_pages["html"])
            values[name] = field.read(page, page.root)
        return values

    def parse_chunk(chunk: pa.RecordBatch, tag_cache: TagCache) -> pa.RecordBatch:
        captures = list(
            zip(*(chunk[col].to_pylist() for col in html_cols), strict=True)
        )
        values = {
            sources: parse_page(sources, tag_cache)
            for sources in dict.fromkeys(captures)
        }
        extracted = pa.RecordBatch.from_pylist(
            [values[c] for c in captures], schema=arrow_schema
        )
        return pa.RecordBatch.from_arrays(
            [*chunk.select(other_cols).columns, *extracted.columns],
            names=[*other_cols, *fields],
        )

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = sum(
            pc.binary_length(batch[col]).fill_null(0).to_numpy() for col in html_cols
        )
        _, starts = np.unique(
            np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES, return_index=True
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tag_cache = TagCache()
        for batch in batches:
            yield from (parse_chunk(chunk, tag_cache) for chunk in split_batch(batch))

    binary_df = pages.selectExpr(
        *(f"`{name}`" for name in other_cols),
        *(f"CAST(`{c}` AS BINARY) AS `{c}`" for c in html_cols),
    )
    return binary_df.mapInArrow(
        parse_batches,
        StructType([*(pages.schema[n] for n in other_cols), *field_schema]),
    )
