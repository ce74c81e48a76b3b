"""Machine learning models trained on post text.

Each takes posts with `url`, `title` and `content` columns, as returned by `get_post_texts`. The URL
is only an identifier, never a feature. Tokens are not filtered by frequency, and no vocabulary is
collected to the driver: token weights stay in a DataFrame, and vectors use feature hashing.
"""

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    exp,
    explode,
    explode_outer,
    expr,
    lit,
    log,
    log1p,
    map_from_arrays,
    transform,
    when,
)

from threadmill.functions.text import words
from threadmill.functions.urls import board
from threadmill.operators.comments import get_post_texts
from threadmill.operators.selection import top_n_per_group
from threadmill.operators.skew import salted_lookup
from threadmill.runtime import keeps_only_result, materialize, materialize_measured

_CLUSTERS_PER_TOPIC = 4
_REGRESSION_FEATURES = 1 << 18
_TOPIC_FEATURES = 1 << 14


def find_new_posts(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the posts in one feed's batches whose URL is not in its warehouse."""
    known = stored.select("url", lit(True).alias("is_known")).distinct()
    return (
        get_post_texts(batches)
        .join(known, "url", "left")
        .filter("is_known IS NULL")
        .drop("is_known")
    )


def _with_tokens(posts: DataFrame) -> DataFrame:
    """Add each post's distinct `tokens`. Title words are also added with a `title:` prefix."""
    title_tokens = words("title")
    prefixed = transform(title_tokens, lambda word: concat(lit("title:"), word))
    return posts.withColumn(
        "tokens", array_distinct(concat(title_tokens, prefixed, words("content")))
    )


def _hash_tokens(df: DataFrame, output_col: str, n_features: int) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol=output_col, numFeatures=n_features
    ).transform(df)


def _tokenize_car_board_posts(posts: DataFrame) -> DataFrame:
    car_posts = posts.withColumn("board", board("url")).filter(
        "board IN ('domestic', 'import')"
    )
    return _with_tokens(car_posts).select("url", "board", "tokens")


def _compute_token_log_ratios(train_df: DataFrame) -> DataFrame:
    """Compute the log-likelihood ratio of each `token` for the import versus the domestic board.

    The result, `evidence`, is a decimal so that its sum does not depend on token order.
    """
    counts, metrics = materialize_measured(
        train_df.select("board", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            *(
                expr(f"count_if(board = '{b}') + 1 AS n_{b}")
                for b in ("import", "domestic")
            )
        ),
        ratio="coalesce(sum(n_import) / sum(n_domestic), 1)",
    )
    log_ratio = log(col("n_import") / col("n_domestic") / metrics["ratio"])
    return counts.select("token", log_ratio.cast("decimal(12, 9)").alias("evidence"))


@keeps_only_result
def classify_boards(known: DataFrame, new: DataFrame) -> DataFrame:
    """Train naive Bayes on `known` car posts and classify `new` ones as import or domestic.

    If the training set has one class, it is always predicted. If it is empty, `p_import` is 0.5.
    """
    train_df, metrics = materialize_measured(
        _tokenize_car_board_posts(known),
        share="coalesce(avg(double(board = 'import')), 0.5)",
    )
    prior = metrics["share"]
    prior_logit = (
        math.log(prior / (1 - prior))
        if 0 < prior < 1
        else math.copysign(math.inf, prior - 0.5)
    )
    token = explode_outer("tokens").alias("token")
    new_tokens = materialize(
        _tokenize_car_board_posts(new).select("url", "board", token)
    )
    log_odds = coalesce(F.sum("evidence").cast("double"), lit(0)) + prior_logit
    return (
        salted_lookup(
            new_tokens, _compute_token_log_ratios(train_df), ["token"], "left"
        )
        .groupBy("url", "board")
        .agg((1 / (1 + exp(-log_odds))).alias("p_import"))
        .withColumn(
            "predicted_board", expr("IF(p_import >= 0.5, 'import', 'domestic')")
        )
        .select("url", "board", "predicted_board", "p_import")
    )


@keeps_only_result
def predict_comments(
    known: DataFrame, new: DataFrame, penalty: float = 100.0
) -> DataFrame:
    """Train on the `n_comments` of `known` posts and add `predicted_comments` to `new` posts.

    The model is a ridge regression on the log-transformed count, so a single pinned thread does
    not dominate the fit. If all training counts are equal, that count is always predicted.

    Args:
        penalty: L2 strength, as the document frequency at which a token's weight is halved.
    """
    train_df, metrics = materialize_measured(
        _with_tokens(known).select("tokens", log1p("n_comments").alias("label")),
        n="count(*)",
        least="coalesce(min(label), 0)",
        most="coalesce(max(label), 0)",
    )
    if metrics["least"] < metrics["most"]:
        ridge = LinearRegression(
            regParam=penalty / metrics["n"],
            standardization=False,
            solver="l-bfgs",
            tol=1e-4,
        )
        model = ridge.fit(_hash_tokens(train_df, "features", _REGRESSION_FEATURES))
        scored = model.transform(
            _hash_tokens(_with_tokens(new), "features", _REGRESSION_FEATURES)
        )
    else:
        scored = new.withColumn("prediction", lit(metrics["most"]))
    clipped_count = expr("expm1(least(greatest(prediction, 0), 700))")
    return scored.select(*new.columns, clipped_count.alias("predicted_comments"))


def _merge_clusters_into_topics(
    sums: np.ndarray, sizes: np.ndarray, n_topics: int
) -> list[int]:
    """Greedily merge clusters by lowest cohesion loss, capping merges at half of all articles."""
    gram = sums @ sums.T
    membership = np.eye(len(sizes))
    while len(membership) > n_topics:
        topic_gram = membership @ gram @ membership.T
        counts = membership @ sizes
        a, b = np.triu_indices(len(membership), 1)
        merged_norms = np.sqrt(
            topic_gram[a, a] + 2 * topic_gram[a, b] + topic_gram[b, b]
        )
        losses = np.sqrt(topic_gram[a, a]) + np.sqrt(topic_gram[b, b]) - merged_norms
        best_pair = np.where(
            2 * (counts[a] + counts[b]) <= sizes.sum(), losses, np.inf
        ).argmin()
        membership[a[best_pair]] += membership[b[best_pair]]
        membership = np.delete(membership, b[best_pair], axis=0)
    return membership.argmax(axis=0).tolist()


def _split_topic_in_thirds(
    assigned: DataFrame, topic: int, new_topics: tuple[int, int]
) -> DataFrame:
    """Move a third of `topic` to each new topic, using MinHash to keep similar articles together."""
    min_hash = "coalesce(array_min(transform(tokens, token -> hash(token))), 0)"
    ranked = assigned.withColumn("rank", expr(f"{min_hash} + hash(url) / pow(2, 32)"))
    low, high = ranked.filter(col("topic") == topic).approxQuantile(
        "rank", [1 / 3, 2 / 3], 1e-3
    )
    keep_topic = when((col("topic") != topic) | (col("rank") <= low), col("topic"))
    return ranked.withColumn(
        "topic",
        keep_topic.when(col("rank") <= high, new_topics[0]).otherwise(new_topics[1]),
    )


def _cluster_articles(articles: DataFrame, n_articles: int, n_topics: int) -> DataFrame:
    """Assign a `topic` using k-means with cosine distance on TF-IDF vectors.

    A small constant feature avoids zero vectors for articles with no informative tokens. A poor
    initialization could combine unrelated topics, so extra clusters are fitted and then merged.
    If one cluster holds over half of the articles, it is split across three topics.
    """
    if not n_articles:
        return articles.withColumn("topic", lit(0))
    term_freqs = _hash_tokens(articles, "counts", _TOPIC_FEATURES).withColumn(
        "constant", lit(0.01)
    )
    stages = [
        IDF(inputCol="counts", outputCol="weights"),
        VectorAssembler(inputCols=["weights", "constant"], outputCol="direction"),
        Normalizer(inputCol="direction", outputCol="features"),
        KMeans(k=_CLUSTERS_PER_TOPIC * n_topics, distanceMeasure="cosine", seed=0),
    ]
    clustered = Pipeline(stages=stages).fit(term_freqs).transform(term_freqs)
    summaries = clustered.groupBy("prediction").agg(
        Summarizer.sum(col("features")), count("*")
    )
    rows = (
        (cluster, sum_.toArray(), size)
        for cluster, sum_, size in sorted(summaries.collect())
    )
    clusters, sums, sizes = map(np.array, zip(*rows))
    is_imbalanced = 2 * sizes.max() > n_articles
    topics = _merge_clusters_into_topics(sums, sizes, n_topics - 2 * is_imbalanced)
    cluster_to_topic = map_from_arrays(lit(clusters.tolist()), lit(topics))
    assigned = clustered.withColumn("topic", cluster_to_topic[col("prediction")])
    if is_imbalanced:
        return _split_topic_in_thirds(
            assigned, topics[sizes.argmax()], (n_topics - 2, n_topics - 1)
        )
    return assigned


@keeps_only_result
def discover_topics(posts: DataFrame, n_topics: int = 8, n_terms: int = 5) -> DataFrame:
    """Assign each post a `topic`, with that topic's most representative terms as `top_terms`."""
    if n_topics < 4:
        raise ValueError("There must be at least four topics.")
    tokens = array_union(words("title"), words("content")).alias("tokens")
    articles, metrics = materialize_measured(posts.select("url", tokens), n="count(*)")
    assigned = _cluster_articles(articles, metrics["n"], n_topics)
    term_score = expr("double(n) * n") / F.sum("n").over(Window.partitionBy("term"))
    terms = (
        assigned.select("topic", explode("tokens").alias("term"))
        .groupBy("topic", "term")
        .agg(count("*").alias("n"))
        .withColumn("typicality", term_score)
    )
    top_terms = (
        top_n_per_group(terms, ["topic"], [desc("typicality"), "term"], n_terms)
        .groupBy("topic")
        .agg(
            expr("sort_array(collect_list(struct(place, term))).term").alias(
                "top_terms"
            )
        )
    )
    return assigned.join(broadcast(top_terms), "topic", "left").selectExpr(
        "url", "topic", "coalesce(top_terms, array()) AS top_terms"
    )
