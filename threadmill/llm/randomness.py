"""Distinguish random strings from ordinary identifiers with two character-level Markov models.

Both are trained in one aggregation over labelled samples. The fitted model is a fixed-size lookup
table of per-transition log-likelihood ratios, which a column expression sums over a string.
"""

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    conv,
    elt,
    explode,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    trim,
    unhex,
    upper,
    xxhash64,
)

from threadmill.llm.columns import let

TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Words commonly used in code and configuration identifiers.
IDENTIFIER_WORDS = """
    abstract access account adapter address application array attribute authentication background
    batch binary block browser buffer build button cache callback change check child class client
    column command common component config connection content context controller count create
    current customer data default definition delete description directory display document download
    element enable error event example exception execute factory field file filter find format
    function generate get global group handler header helper height image import index input
    instance interface item java json key keyboard language layout length library line list load
    local manager map max message method min model module name network next node null number object
    option order output package page parameter parser path physical policy position process product
    project property provider public query queue read request resource response result return row
    schema search security server service session set settings size source start status stream
    string style support system table task template test text thread time type update user util
    validate value version view widget width window workflow write
""".split()

_CHAR_CODES = range(ord("+"), ord("z") + 1)
_PSEUDO_COUNT = 0.5


def _transition_indices(token: Column) -> Column:
    """Return the transition table index of each pair of consecutive characters."""
    codes = transform(
        split(token, ""), lambda character: F.ascii(character) - _CHAR_CODES.start
    )
    return let(
        codes,
        lambda codes: transform(
            F.slice(codes, 2, size(codes)),
            lambda code, i: codes[i] * len(_CHAR_CODES) + code,
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each character transition in random versus ordinary strings."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a string of `TOKEN_CHARACTER`s, in nats. A positive score means it is more likely random."""
        ratios_csv = lit(",".join(f"{ratio:.2f}" for ratio in self.log_ratios))
        table = split(ratios_csv, ",").cast("array<float>")
        return aggregate(
            _transition_indices(token), lit(0.0), lambda acc, index: acc + table[index]
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit a model from the character transition counts of all `samples` `(text, is_random)`.

    Rows containing a null and non-token characters are ignored. With no samples, the model
    classifies no string as random.
    """
    tokens = explode(regexp_extract_all("text", lit(f"{TOKEN_CHARACTER}{{2,}}"), 0))
    transition_counts = (
        samples.filter("is_random IS NOT NULL")
        .select("is_random", tokens.alias("token"))
        .select("is_random", explode(_transition_indices(col("token"))).alias("place"))
        .groupBy("is_random", "place")
        .count()
    )
    counts, outgoing_counts = Counter(), Counter()
    for is_random, index, count in transition_counts.collect():
        counts[is_random, index] = count
        outgoing_counts[is_random, index // len(_CHAR_CODES)] += count

    def log_likelihood(is_random: bool, index: int) -> float:
        n_outgoing = outgoing_counts[
            is_random, index // len(_CHAR_CODES)
        ] + _PSEUDO_COUNT * len(_CHAR_CODES)
        return math.log((counts[is_random, index] + _PSEUDO_COUNT) / n_outgoing)

    ratios = (
        log_likelihood(True, i) - log_likelihood(False, i)
        for i in range(len(_CHAR_CODES) ** 2)
    )
    return RandomnessModel(tuple(ratios))


def _choose_option(selector: Column, *options: Column) -> Column:
    return elt(pmod(selector, lit(len(options))).cast("int") + 1, *options)


def _random_key(seed: Column) -> Column:
    """Generate a synthetic key by hashing `seed` and applying a common key encoding."""
    digest = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base36 = concat(*(conv(substring(digest, pos, 15), 16, 36) for pos in (1, 17, 33)))
    url_safe = translate(base64, "+/", "-_")
    return _choose_option(
        seed, digest, upper(digest), base64, url_safe, base36, lower(base36)
    )


def _random_identifier(parts: Column, seed: Column) -> Column:
    """Join the lowercase words in `parts` using a common naming style, or generate a date-like number."""
    snake_case = array_join(parts, "_")
    number = pmod(xxhash64(seed), lit(10**16)).cast("string")
    separator = _choose_option(F.hash(seed), *map(lit, ["", "_", "-", "/"]))
    return _choose_option(
        seed,
        snake_case,
        upper(snake_case),
        array_join(parts, "-"),
        array_join(parts, "/"),
        array_join(parts, ""),
        replace(initcap(array_join(parts, " ")), lit(" ")),
        concat(snake_case, separator, left(number, lit(4))),
        regexp_replace(number, r"^(\d{4})(\d\d)(\d\d)", "$1-$2/$3_"),
    )


def build_labelled_samples(
    docs: DataFrame, max_texts: int = 200, n_generated: int = 20_000
) -> DataFrame:
    """Generate training samples `(text, is_random)` for an unlabelled corpus.

    The positive samples are `n_generated` synthetic keys. The negative samples are the same number
    of identifiers built from common words, plus identifiers built from the plain words of up to
    `max_texts` sampled documents, so that the corpus's own languages are not classified as random.
    Sampling applies only to training.
    """
    seeds = docs.sparkSession.range(n_generated)
    vocabulary = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    sampled_words = (
        vocabulary[pmod(F.hash("id", lit(i)), size(vocabulary))] for i in range(3)
    )

    sample_modulus = max(1, docs.count() // max_texts)
    texts = docs.filter(pmod(F.hash("doc_id"), lit(sample_modulus)) == 0).select("text")
    phrase_pattern = (
        rf"(?<!{TOKEN_CHARACTER})(?:[A-Za-z][a-z]++(?!{TOKEN_CHARACTER}) ?){{1,3}}"
    )
    phrases = (
        texts.orderBy(F.hash("text"), "text")
        .limit(max_texts)
        .select(
            explode(regexp_extract_all("text", lit(phrase_pattern), 0)).alias("phrase")
        )
        .distinct()
    )
    identifier_parts = seeds.select(array(*sampled_words).alias("parts"), "id").union(
        phrases.select(split(lower(trim("phrase")), " "), F.hash("phrase"))
    )
    keys = seeds.select(
        _random_key(col("id")).alias("text"), lit(True).alias("is_random")
    )
    return keys.union(
        identifier_parts.select(_random_identifier(col("parts"), col("id")), lit(False))
    )
