"""Detect licences in documents using the Dice coefficient over word bigrams.

A passage is any span of consecutive lines and sentences, so notices are detected inside long texts
and licences match regardless of line wrapping. Size bounds prune most templates per document, and
most of the rest per passage, before any scoring. The scan is a single pass without a shuffle.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from threadmill.llm.batches import as_strings, with_arrow_columns
from threadmill.llm.license_templates import TEMPLATES
from threadmill.runtime import spread

_WORD_PATTERN = re.compile(r"[^\W_]+")
_SENTENCE_PATTERN = re.compile(r"[^\W_](?:[^.!?\n]++|[.!?](?=\S))*+[.!?]?")
_MATCHES_SCHEMA = "array<struct<license: string, start: int, end: int, dice: double>>"
# Prevents floating-point error from pruning a passage that is exactly at a size bound.
_EPSILON = 1e-9

Bigram = tuple[str, str]


def normalised_words(text: str) -> list[str]:
    """Split `text` into lowercase alphanumeric words, normalising the spelling of "licence"."""
    normalised = unicodedata.normalize("NFKC", text).lower()
    return _WORD_PATTERN.findall(
        normalised.replace("licenc", "licens").replace("https:", "http:")
    )


def find_sentences(text: str) -> list[re.Match]:
    """Return a regex match for each line or sentence in `text`."""
    return list(_SENTENCE_PATTERN.finditer(text))


@dataclass(frozen=True)
class _Template:
    """A `license` template, with the minimum and maximum bigram counts of a matching passage."""

    license: str
    bigrams: Counter[Bigram]
    min_size: float
    max_size: float

    @classmethod
    def of(cls, license: str, text: str, threshold: float) -> "_Template":
        bigrams = Counter(pairwise(normalised_words(text)))
        if not bigrams:
            raise ValueError(f"A template of {license} has fewer than two words.")
        ratio = threshold / (2 - threshold) - _EPSILON
        return cls(license, bigrams, bigrams.total() * ratio, bigrams.total() / ratio)

    def may_be_among(self, bigrams: set[Bigram]) -> bool:
        """Return whether a match is possible, which requires at least `min_size` shared bigrams."""
        return (
            sum(self.bigrams[bigram] for bigram in bigrams & self.bigrams.keys())
            >= self.min_size
        )

    def passages(
        self, bigrams: list[Bigram], offsets: list[int]
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (first sentence, last sentence, Dice score) per passage within the size bounds.

        Args:
            offsets: The word offset of each sentence, followed by the total word count.
        """
        template_size = self.bigrams.total()
        cumulative_hits = [0, *accumulate(map(self.bigrams.__contains__, bigrams))]
        for first, start in enumerate(offsets[:-1]):
            max_stop = min(start + int(self.max_size), len(bigrams))
            if cumulative_hits[max_stop] - cumulative_hits[start] < self.min_size:
                continue
            for last in range(first, len(offsets) - 1):
                stop = offsets[last + 1] - 1
                if stop > max_stop:
                    break
                if cumulative_hits[stop] - cumulative_hits[start] >= self.min_size:
                    n_shared = (Counter(bigrams[start:stop]) & self.bigrams).total()
                    yield first, last, 2 * n_shared / (stop - start + template_size)


def _find_best_matches(
    text: str, templates: list[_Template], threshold: float
) -> list[dict]:
    """Greedily select non-overlapping matches, highest score first.

    The score is the number of shared bigrams minus the number found only in the passage or only
    in the template.
    """
    sentences = [
        (span, words)
        for span in find_sentences(text)
        if (words := normalised_words(span[0]))
    ]
    offsets = [0, *accumulate(len(words) for _, words in sentences)]
    bigrams = list(pairwise(chain.from_iterable(words for _, words in sentences)))
    candidates = []
    for template in templates:
        for first, last, dice in template.passages(bigrams, offsets):
            if dice >= threshold:
                size = offsets[last + 1] - 1 - offsets[first] + template.bigrams.total()
                candidates.append(
                    (
                        round(size * (1 - 1.5 * dice)),
                        first,
                        last,
                        template.license,
                        dice,
                    )
                )

    matched_sentences, matches = set(), []
    for _, first, last, license, dice in sorted(candidates):
        if matched_sentences.isdisjoint(range(first, last + 1)):
            matched_sentences.update(range(first, last + 1))
            start = sentences[first][0].start()
            end = sentences[last][0].end()
            matches.append(
                {"license": license, "start": start, "end": end, "dice": dice}
            )
    return matches


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.75,
) -> DataFrame:
    """Scan each full text and add its `matches`, plus the `license` and `dice` of the best match.

    A match is a passage whose Dice coefficient with a template is at least `threshold`, with
    bigrams compared as multisets. Matches do not overlap and are listed in text order, with
    `start` and `end` offsets in code points. Ties are broken by earliest passage, then by licence
    name. A text with no match, including a null or empty text, gets an empty `matches` list and
    null `license` and `dice`. Duplicate rows get identical results.

    Texts may be of any length. Empty input returns an empty DataFrame, and existing columns with
    the output names are overwritten.

    Args:
        templates: A mapping from licence name to its template texts.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    index = [
        _Template.of(name, text, threshold)
        for name in templates
        for text in templates[name]
    ]
    template_bigrams = set().union(*(template.bigrams for template in index))

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        ranked_matches = []
        for text in as_strings(texts):
            shared = template_bigrams.intersection(pairwise(normalised_words(text)))
            candidates = shared and [
                template for template in index if template.may_be_among(shared)
            ]
            ranked_matches.append(
                _find_best_matches(text, candidates, threshold) if candidates else []
            )
        return {
            "license": [
                matches[0]["license"] if matches else None for matches in ranked_matches
            ],
            "dice": [
                matches[0]["dice"] if matches else None for matches in ranked_matches
            ],
            "matches": [
                sorted(matches, key=lambda match: match["start"])
                for matches in ranked_matches
            ],
        }

    schema = f"license string, dice double, matches {_MATCHES_SCHEMA}"
    return with_arrow_columns(spread(docs), ["text"], scan_batch, schema)
