"""Encode text to token ids and decode it, using a byte-level BPE tokenizer file.

Each task splits its texts into chunks before whitespace and deduplicates them. Uncached chunks are
normalized and pre-tokenized according to the file, and `merges` encodes uncached words by
traversing their trie. No shuffle is needed, and the per-worker caches are bounded.
"""

import gc
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from threadmill.filesystem import HadoopDirectory
from threadmill.llm.batches import (
    as_bytes,
    to_binary_array,
    get_binary_buffers,
    with_arrow_columns,
)
from threadmill.llm.merges import MergeTable
from threadmill.runtime import spread

DEFAULT_CACHE_BYTES = 20 << 20

_CACHE_TO_SLICE_RATIO = 5
_COMPUTE_SLICE_SIZE = 1024
# This byte never occurs in valid UTF-8, so it can distinguish added tokens from ordinary words.
_ADDED_TOKEN_MARKER = b"\xff"

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {b: b for b in _PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
)
# Byte-level pre-tokenization pattern, used unless the tokenizer defines its own.
_DEFAULT_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches all but the Latin, Cyrillic, kana, Han and Hangul ranges stable across Unicode versions.
_UNSAFE_CHAR_PATTERN = "[^\t\n\r -~\xa1-ʯЀ-ѿ‐-‧ぁ-ゖァ-ヺ一-龥가-힣]"

_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_MULTIBYTE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def _get_pretokenizer_pattern(spec: dict) -> str:
    """Return the pre-tokenization regex, rejecting tokenizers that cannot be reproduced exactly."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = [
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    ]
    token_options = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        spec["normalizer"]
    )
    unsupported = [name for name in model_options if model.get(name)]
    unsupported += [
        name
        for name in token_options
        if any(token[name] for token in spec["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"These tokenizer settings are not supported: {', '.join(unsupported)}."
        )
    match model["type"], pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case "BPE", [
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        ]:
            return _DEFAULT_WORD_PATTERN
        case "BPE", [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "The tokenizer must be a byte-level BPE that finds words by one pattern."
    )


def _build_text_pipeline(spec: dict) -> Tokenizer:
    """Build the normalizer, pre-tokenizer and decoder without loading the vocabulary or merges."""
    overrides = {
        "model": spec["model"] | {"vocab": {}, "merges": []},
        "added_tokens": [],
    }
    return Tokenizer.from_str(json.dumps(spec | overrides))


def _find_chunk_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of whitespace known to follow non-whitespace."""
    space_offsets = np.flatnonzero(_IS_ASCII_SPACE[data[2:]]) + 2
    prev_bytes = data[space_offsets - 1]
    can_split = np.where(
        prev_bytes < 0x80,
        prev_bytes > 0x20,
        ~_MAY_BE_MULTIBYTE_SPACE[data[space_offsets - 2]],
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[can_split]] = is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _apply_in_slices(
    func: Callable[[list[bytes]], pa.Array], strings: pa.Array
) -> pa.Array:
    """Apply `func` to `strings`, converting only one slice at a time to Python objects."""
    starts = range(0, len(strings) + 1, _COMPUTE_SLICE_SIZE)
    return pa.concat_arrays(
        func(as_bytes(strings.slice(start, _COMPUTE_SLICE_SIZE))) for start in starts
    )


class _BytesCache:
    """Memoization cache for byte strings that uses a quarter of the memory of a dict.

    When full, it evicts the newest half of its entries, since frequent strings tend to appear early.
    """

    def __init__(self, max_bytes: int) -> None:
        self._max_bytes = max_bytes
        self._keys = self._values = pa.array([], pa.binary())

    def apply(self, func: Callable[[pa.Array], pa.Array], keys: pa.Array) -> pa.Array:
        """Return the value for each key, passing only the distinct cache misses to `func`."""
        n_cached = len(self._keys)
        encoded_keys = pa.concat_arrays([self._keys, keys]).dictionary_encode()
        new_values = func(encoded_keys.dictionary[n_cached:])
        self._keys, self._values = encoded_keys.dictionary, pa.concat_arrays(
            [self._values, new_values]
        )
        result = self._values.take(encoded_keys.indices[n_cached:])
        while (
            len(self._keys)
            and self._keys.nbytes + self._values.nbytes > self._max_bytes
        ):
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]
        return result


class _PreTokenizer:
    """Splits text chunks into byte-string words, prefixing each added token with a marker."""

    def __init__(self, spec: dict, added_tokens: Iterable[str]) -> None:
        added_pattern = (
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._at_added = re.compile(f"({added_pattern})")
        self._needs_care = re.compile(f"{_UNSAFE_CHAR_PATTERN}|{added_pattern}").search
        self._find_words = regex.compile(_get_pretokenizer_pattern(spec)).findall
        pipeline = _build_text_pipeline(spec)
        self._normalize = (
            pipeline.normalizer.normalize_str if pipeline.normalizer else str
        )
        self._pre_tokenize = pipeline.pre_tokenizer.pre_tokenize_str

    def _split_with_care(self, text: str) -> list[bytes]:
        words = []
        for i, part in enumerate(self._at_added.split(text)):
            if i % 2:
                words.append(_ADDED_TOKEN_MARKER + part.encode())
            else:
                pre_tokens = self._pre_tokenize(self._normalize(part))
                words.extend(
                    word.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
                    for word, _ in pre_tokens
                )
        return words

    def split(self, chunks: list[bytes]) -> pa.Array:
        """Split chunks into words. The fast path normalizes in bulk and splits by regex alone."""
        texts = [chunk.decode(errors="replace") for chunk in chunks]
        fast_path_texts = ["" if self._needs_care(text) else text for text in texts]
        normalized_texts = self._normalize("\0".join(fast_path_texts)).split("\0")
        words = [
            self._find_words(normalized) if normalized else self._split_with_care(text)
            for text, normalized in zip(texts, normalized_texts)
        ]
        return pa.array(words, pa.list_(pa.binary()))


class Codec:
    """Encodes and decodes Arrow arrays using a tokenizer's JSON `definition`.

    The pre-tokenizer must never produce a word in which whitespace follows a visible character.
    """

    def __init__(self, definition: str, memo_bytes: int = DEFAULT_CACHE_BYTES) -> None:
        spec = json.loads(definition)
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._splitter = _PreTokenizer(spec, added_tokens)
        self._decoder = _build_text_pipeline(spec).decoder
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        # Each byte maps to its own code point, shifted up if it carries the end-of-word suffix.
        self._last_byte_shift = 0x100 if word_suffix else 0
        symbols = {
            chr(byte + shift): vocabulary[chr(codepoint) + suffix]
            for shift, suffix in [(0, ""), (self._last_byte_shift, word_suffix)]
            for codepoint, byte in _CODEPOINT_TO_BYTE.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            symbols, ([vocabulary[t] for t in (a, b, a + b)] for a, b in pairs)
        )
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | added_tokens).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )
        self._added = {
            _ADDED_TOKEN_MARKER + token.encode(): [token_id]
            for token, token_id in added_tokens.items()
        }
        self._known_chunks = _BytesCache(memo_bytes)
        self._known_words = _BytesCache(memo_bytes)

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Return the token ids of each word as packed 32-bit integers."""
        shift = self._last_byte_shift
        symbol_strings = [
            word[:-1].decode("latin-1") + chr(word[-1] + shift) for word in words
        ]
        merged_ids = dict(self._merges.encode(symbol_strings))
        ids = map(self._added.get, words, map(merged_ids.get, symbol_strings))
        return pa.array(
            [array("i", word_ids).tobytes() for word_ids in ids], pa.binary()
        )

    def _encode_in_order(self, words: pa.Array) -> pa.Array:
        """Encode words in sorted order so common prefixes share a trie, then restore input order."""
        order = pc.sort_indices(words)
        return _apply_in_slices(self._encode_words, words.take(order)).take(
            pc.sort_indices(order)
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        words = _apply_in_slices(self._splitter.split, chunks)
        packed_ids = self._known_words.apply(self._encode_in_order, words.flatten())
        ids, offsets = get_binary_buffers(packed_ids, np.int32)
        return to_binary_array(ids, offsets[words.offsets.to_numpy()])

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_bounds = get_binary_buffers(texts, np.uint8)
        chunk_bounds = _find_chunk_bounds(data, text_bounds)
        packed_ids = self._known_chunks.apply(
            self._encode_chunks, to_binary_array(data, chunk_bounds)
        )
        ids, offsets = get_binary_buffers(packed_ids, np.int32)
        return pa.ListArray.from_arrays(
            offsets[np.searchsorted(chunk_bounds, text_bounds)], ids
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._names) - 1
        flat_tokens = self._names.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        valid_counts = np.insert(
            np.cumsum(flat_tokens.is_valid().to_numpy(zero_copy_only=False)), 0, 0
        )
        offsets = np.insert(
            np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy()), 0, 0
        )
        tokens = pa.ListArray.from_arrays(
            valid_counts[offsets].astype(np.int32), flat_tokens.drop_null()
        )
        if self._decoder:
            return pa.array(map(self._decoder.decode, tokens.to_pylist()), pa.string())
        return pc.binary_join(tokens, " ")


def _distribute_codec(
    spark: SparkSession, tokenizer_path: str, memo_bytes: int = DEFAULT_CACHE_BYTES
) -> Callable[[], Codec]:
    """Broadcast the tokenizer file and return a getter that builds the codec once per worker."""
    uri = (
        tokenizer_path
        if "://" in tokenizer_path
        else f"file://{os.path.abspath(tokenizer_path)}"
    )
    directory, _, filename = uri.rpartition("/")
    definition = HadoopDirectory(spark, directory).read_text(filename)
    _get_pretokenizer_pattern(json.loads(definition))
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_codec() -> Codec:
        if "codec" not in broadcast.value:
            # A reused worker may still hold the codec from an earlier job.
            gc.collect()
            broadcast.value["codec"] = Codec(broadcast.value["definition"], memo_bytes)
        return broadcast.value["codec"]

    return get_codec


def encode_texts(
    docs_df: DataFrame,
    tokenizer_path: str,
    decode: bool = False,
    memo_bytes: int = DEFAULT_CACHE_BYTES,
) -> DataFrame:
    """Add the token `ids` of each `text`, untruncated. Null or empty text yields an empty array.

    Special tokens are not inserted, but any that appear in the text are mapped to their ids. Rows
    are encoded independently, so duplicate rows get identical results.

    Supports texts of any length and empty input. Existing output columns are replaced.

    Args:
        tokenizer_path: Local path or Hadoop URI of a `tokenizer.json` file.
        decode: Whether to also add the `decoded` column (see `decode_ids`) in the same pass.
        memo_bytes: Per-worker size limit for each of the chunk and word caches. Other buffers scale
            with it, so lower values use less memory but run slower. Does not affect the output.
    """
    get_codec = _distribute_codec(docs_df.sparkSession, tokenizer_path, memo_bytes)

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = get_codec().encode(texts)
        return (
            {"ids": ids, "decoded": get_codec().decode(ids)} if decode else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    slice_size = max(1, memo_bytes // _CACHE_TO_SLICE_RATIO)
    return with_arrow_columns(spread(docs_df), ["text"], encode, schema, slice_size)


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the token `ids`, including special tokens, into a `decoded` column.

    Null and unknown ids are skipped, and a null array yields an empty string. If the tokenizer has
    no decoder, tokens are joined with spaces.
    """
    get_codec = _distribute_codec(df.sparkSession, tokenizer_path)
    return with_arrow_columns(
        df, ["ids"], lambda ids: {"decoded": get_codec().decode(ids)}, "decoded string"
    )
