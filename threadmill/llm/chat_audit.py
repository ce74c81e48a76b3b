"""Parse formatted conversations and compute checksums of their training content."""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame

from threadmill.llm.batches import Batches, map_batches, slice_batches
from threadmill.llm.chat import ChatTemplate
from threadmill.runtime import union_all

_DIGEST_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
              formatted_chars long"""
_ROWS_PER_BATCH = 4096


def _compute_digest(parts: Iterable[dict], template: ChatTemplate) -> dict[str, object]:
    turns_hash, loss_hash = sha256(), sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(
                part["formatted"][span["start"] : span["end"]]
            )
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _compute_digest_batches(
    batches: Batches, template: ChatTemplate
) -> Iterator[dict[str, list]]:
    parts = (
        part
        for batch_slice in slice_batches(batches, "formatted")
        for part in batch_slice.to_pylist()
    )
    rows = (
        {"conv_id": conv_id} | _compute_digest(conv_parts, template)
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield {name: [row[name] for row in batch] for name in batch[0]}


def audit_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Summarize `format_chats` output per conversation, to reconcile with the source or another run.

    Each row has `n_turns` and `turns_sha256`, over the newline-terminated role and text of each
    parsed turn; `loss_chars` and `loss_sha256`, over the unescaped text of the loss spans; and
    `formatted_chars`. Hashing is order-sensitive, so each multi-part conversation is streamed in
    order through one task, a few parts at a time. Single-part conversations are not shuffled.
    """
    schema = f"conv_id {formatted_df.schema['conv_id'].dataType.simpleString()}, {_DIGEST_SCHEMA}"
    parts_df = formatted_df.select(
        "conv_id", "part", "n_parts", "formatted", "loss_spans"
    )
    single_part_df = parts_df.filter("n_parts = 1")
    multi_part_df = (
        parts_df.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    compute_digests = partial(_compute_digest_batches, template=template)
    return union_all(
        map_batches(df, compute_digests, schema)
        for df in (single_part_df, multi_part_df)
    )
