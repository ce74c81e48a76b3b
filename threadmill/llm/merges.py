"""Batch byte-pair encoding (BPE) of words in a single traversal of their symbol trie.

Removing the last token from an encoding leaves the encoding of the remaining prefix, so only the
last token of each prefix needs to be stored. It is the unique token ending there that would not
merge with the preceding token (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
A depth-first traversal computes it once per prefix, however many words share that prefix.

Words and tokens are represented as strings with one character per symbol.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

_MAX_TRIE_DEPTH = 32
_PAIR_CACHE_SIZE = 1 << 19
_SUFFIX_CACHE_SIZE = 1 << 16


class _LazyDict(dict):
    """A dictionary that computes and caches each value on first access."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key: object) -> object:
        self[key] = value = self._function(key)
        return value


def _build_trie(words: Iterable[str]) -> dict:
    """Build a trie of nested dictionaries keyed by symbol, with the words as leaves.

    Long prefixes are rarely shared, so the suffix beyond `_MAX_TRIE_DEPTH` is a single edge.
    """
    root = {}
    for word in words:
        node = root
        for symbol in word[:_MAX_TRIE_DEPTH]:
            node = node.get(symbol) or node.setdefault(symbol, {})
        node[word[_MAX_TRIE_DEPTH:]] = word
    return root


class MergeTable:
    """A BPE encoder built from base `symbol_ids` and rank-ordered `(left, right, merged)` rules."""

    def __init__(
        self, symbol_ids: Mapping[str, int], merges: Iterable[tuple[int, int, int]]
    ) -> None:
        vocab = {token: symbol for symbol, token in symbol_ids.items()}
        self._rank = dict.fromkeys(vocab, -1)
        self._parts: dict[int, tuple[int, int]] = {}
        for rank, (left, right, merged) in enumerate(merges):
            if merged in vocab or left not in vocab or right not in vocab:
                raise ValueError(
                    f"Merge {rank} does not make a new token of two earlier ones."
                )
            vocab[merged] = vocab[left] + vocab[right]
            self._rank[merged], self._parts[merged] = rank, (left, right)
        self._pair_rank = {
            parts: self._rank[token] for token, parts in self._parts.items()
        }
        self._length = {token: len(text) for token, text in vocab.items()}

        for token, (left, right) in self._parts.items():
            parts_in_vocab = left in vocab and right in vocab
            if not (
                parts_in_vocab and self._stay_apart(left, right, self._rank[token])
            ):
                del vocab[token]
        self._token = {text: token for token, text in vocab.items()}
        self._beginnings = {
            text[:n] for text in self._token for n in range(1, len(text) + 1)
        }
        self._forget()

    def _forget(self) -> None:
        self._known_endings = _LazyDict(self._endings)
        self._can_follow = _LazyDict(
            lambda right: _LazyDict(lambda left: self._stay_apart(left, right))
        )

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the two tokens' boundary.

        Undoes the merges that produced the tokens in reverse order. Merges of equal rank apply
        from left to right.
        """
        rank = self._rank
        while self._pair_rank.get((left, right), math.inf) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit = rank[left]
                left = self._parts[left][1]
            elif rank[right] >= 0:
                rank_limit = rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _endings(self, text: str) -> tuple[str, list[tuple[int, int, _LazyDict]]]:
        """Return the longest suffix of `text` that is a token prefix, and all suffix tokens.

        Tokens are listed longest first, each with its length and a lookup of valid predecessors.
        """
        suffixes = [text[n:] for n in range(len(text)) if text[n:] in self._beginnings]
        tokens = [self._token[suffix] for suffix in suffixes if suffix in self._token]
        return suffixes[0], [
            (token, self._length[token], self._can_follow[token]) for token in tokens
        ]

    def _read_back(self, last_tokens: list[int]) -> list[int]:
        tokens, end = [], len(last_tokens)
        while end:
            tokens.append(last_tokens[end - 1])
            end -= self._length[tokens[-1]]
        return tokens[::-1]

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each distinct word in `words` with its token ids."""
        n_cached_pairs = sum(map(len, self._can_follow.values()))
        if (
            n_cached_pairs > _PAIR_CACHE_SIZE
            or len(self._known_endings) > _SUFFIX_CACHE_SIZE
        ):
            self._forget()
        suffix_cache = self._known_endings
        last_tokens: list[int] = []
        stack = [(_build_trie(words), 0, "")]
        while stack:
            node, depth, suffix = stack.pop()
            del last_tokens[depth:]
            while node and isinstance(node, dict):
                symbols, child = node.popitem()
                if node:
                    stack.append((node, depth, suffix))
                for symbol in symbols:
                    suffix, candidates = suffix_cache[suffix + symbol]
                    for token, length, can_follow in candidates:
                        if length > depth or can_follow[last_tokens[-length]]:
                            break
                    last_tokens.append(token)
                    depth += 1
                node = child
            if isinstance(node, str):
                yield node, self._read_back(last_tokens)
