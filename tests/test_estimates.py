"""Tests for approximate aggregations and ML models against exact values and held-out posts."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    to_multiset,
    batch_row,
    create_df,
    read_table,
    run_sql,
    write_tables,
)
from threadmill.operators.bloom import BloomFilter
from threadmill.plans import audits, insights, sql
from threadmill.reports import commenters, models

POSTS_SCHEMA = "url string, title string, content string"


def run_exact_query(data_dir, query):
    return run_sql(data_dir, sql.with_shared_views(query))[1]


def test_seen_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    batch_keys = set(run_exact_query(data_dir, "SELECT feed, dup_hash FROM loadable"))
    new_keys = set(run_exact_query(data_dir, "SELECT feed, dup_hash FROM unstored"))
    rows = audits.approx_seen_filter(spark, data_dir).collect()
    flagged_keys = {row[:2] for row in rows if row.maybe_stored}
    assert to_multiset(row[:2] for row in rows) == to_multiset(batch_keys)
    assert flagged_keys >= batch_keys - new_keys
    assert len(flagged_keys & new_keys) <= 0.01 * len(new_keys) + 1


def test_saved_bloom_filter_is_much_smaller_than_its_fingerprints(spark, tmp_path):
    keys = spark.range(200_000).selectExpr(
        "id < 100000 AS is_stored", "sha2(string(id), 256) AS h"
    )
    BloomFilter.of(keys.where("is_stored"), ["h"], 16 * 100_000).save(
        str(tmp_path / "filter")
    )
    flagged_df = BloomFilter.load(spark, str(tmp_path / "filter")).passing(keys, ["h"])
    hits = dict(flagged_df.groupBy("is_stored").count().collect())
    assert hits[True] == 100_000
    assert hits[False] < 500
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*.parquet"))
        < 100_000 * 5
    )


def test_approx_distinct_commenters_is_within_five_percent(spark, data_dir):
    authors = defaultdict(set)
    query = "SELECT feed, commented_at::DATE, c_author FROM stored_rows WHERE c_author <> ''"
    for feed, day, author in run_exact_query(
        data_dir, f"{query} AND commented_at IS NOT NULL"
    ):
        authors[feed, day].add(author)
    rows = insights.approx_distinct_commenters(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(authors)
    for feed, day, daily_estimate, weekly_estimate in rows:
        weekly_authors = set().union(
            *(authors[feed, day - timedelta(days=lag)] for lag in range(7))
        )
        assert daily_estimate == pytest.approx(len(authors[feed, day]), rel=0.05)
        assert weekly_estimate == pytest.approx(len(weekly_authors), rel=0.05)


def test_author_sketches_are_accurate_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "'forum' AS feed",
        "string(id div 2) AS c_author",
        "concat('24.03.0', 1 + id % 3, ' 10:00') AS c_datetime",
    )
    latest = max(
        commenters.estimate_rolling_authors(
            commenters.build_daily_author_sketches(df)
        ).collect()
    )
    assert latest[2:] == pytest.approx((100_000, 150_000), rel=0.03)


def test_delay_quantiles_are_within_rank_error_bounds(spark, data_dir):
    delays = defaultdict(list)
    query = """
        SELECT DISTINCT feed, site, date_diff('minute', posted_at, commented_at),
                        [url, datetime, c_author, c_datetime, c_content]
        FROM stored_rows
        WHERE commented_at >= posted_at AND url || c_author || c_content IS NOT NULL
    """
    for feed, site, delay, _ in sorted(run_exact_query(data_dir, query)):
        delays[feed, site].append(delay)
    rows = insights.approx_reply_delay_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*key, len(values)) for key, values in delays.items()
    )
    for feed, site, n, *estimates in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = math.ceil((q + 0.005) * n)
            assert estimate in delays[feed, site][min_rank - 1 : max_rank]


def make_post_rows(post_id, title, board, n_comments):
    url = f"https://f/read?board={board}&no={post_id}"
    return [batch_row(str(n), title=title, url=url) for n in range(n_comments)] * 2


@pytest.fixture(scope="module")
def telling_dir(tmp_path_factory):
    """Write posts whose titles predict their board and comment count, plus edge-case rows."""
    templates = [("Quorvex 리콜", "import", 9), ("가람결 세차", "domestic", 1)]
    warehouse_rows = [
        row
        for post_id in range(20)
        for row in make_post_rows(post_id, *templates[post_id % 2])
    ]
    warehouse_rows += [
        batch_row(url=None),
        batch_row(title=None, url="https://f/read?board=import&no=50"),
    ]
    batch_rows = [
        *make_post_rows(0, *templates[0]),
        *make_post_rows(50, *templates[0]),
        *make_post_rows(60, "QUORVEX 리콜?", "import", 7),
        *make_post_rows(61, "가람결 세차", "domestic", 2),
        *make_post_rows(62, "가람결 세차", "import", 30),
        batch_row(None, title="", content="", url="no board"),
        batch_row(content=None, url="no body"),
    ]
    tables = {"forum_warehouse": warehouse_rows, "forum_batches": batch_rows}
    return write_tables(tmp_path_factory.mktemp("telling"), tables)


def test_board_classifier_uses_text_without_label_leakage_from_url(spark, telling_dir):
    rows = sorted(insights.board_classifier(spark, telling_dir).collect())
    assert [(row.url[-2:], row.board, row.predicted_board) for row in rows] == [
        ("61", "domestic", "domestic"),
        ("60", "import", "import"),
        ("62", "import", "domestic"),
    ]
    assert rows[0].p_import == rows[2].p_import


def test_comment_volume_model_uses_text_without_label_leakage_from_row_count(
    spark, telling_dir
):
    rows = insights.comment_volume_model(spark, telling_dir).collect()
    predicted = {row.n_comments: row.predicted_comments for row in rows}
    assert sorted(row.n_comments for row in rows) == [0, 2, 7, 30]
    assert predicted[7] > predicted[0] > predicted[2] == predicted[30]


def get_unstored_urls(data_dir):
    stored_urls = {row["url"] for row in read_table(data_dir, "forum_warehouse")} | {
        None
    }
    batch_rows = read_table(data_dir, "forum_batches")
    return {
        row["url"] for row in batch_rows if None not in (row["title"], row["content"])
    } - stored_urls


def test_board_classifier_accuracy_on_unseen_posts(spark, sample_dir):
    rows = insights.board_classifier(spark, sample_dir).collect()
    assert to_multiset(row.url for row in rows) == to_multiset(
        get_unstored_urls(sample_dir)
    )
    assert all(
        f"board={row.board}" in row.url and 0 <= row.p_import <= 1 for row in rows
    )
    assert all(
        (row.p_import >= 0.5) == (row.predicted_board == "import") for row in rows
    )
    assert np.mean([row.board == row.predicted_board for row in rows]) > 0.75


def test_comment_volume_model_rank_correlation_on_unseen_posts(spark, sample_dir):
    rows = insights.comment_volume_model(spark, sample_dir).collect()
    columns = ("url", "c_author", "c_datetime", "c_content")
    comments = {
        tuple(row[c] for c in columns)
        for row in read_table(sample_dir, "forum_batches")
    }
    comment_counts = Counter(comment[0] for comment in comments if None not in comment)
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (u, comment_counts[u]) for u in get_unstored_urls(sample_dir)
    )
    assert all(0 <= row.predicted_comments < math.inf for row in rows)
    assert pd.DataFrame([row[1:] for row in rows]).rank().corr()[0][1] > 0.4


@pytest.mark.parametrize(
    ("n_known", "p_import", "n_comments"), [(0, 0.5, 0), (4, 1, 3)]
)
def test_models_fall_back_to_mean_without_training_features(
    spark, n_known, p_import, n_comments
):
    train_df = create_df(
        spark,
        [("/?board=import", "", "", 3)] * n_known,
        f"{POSTS_SCHEMA}, n_comments long",
    )
    test_df = create_df(
        spark,
        [("/?board=domestic", "", "?"), ("/?board=other", "a", "b")],
        POSTS_SCHEMA,
    )
    assert [
        row.p_import for row in models.classify_boards(train_df, test_df).collect()
    ] == [p_import]
    predicted = [
        row.predicted_comments
        for row in models.predict_comments(train_df, test_df).collect()
    ]
    assert predicted == pytest.approx([n_comments] * 2)


def test_topics_group_similar_articles(spark, sample_dir):
    texts = {}
    for row in read_table(sample_dir, "news_warehouse"):
        if None not in (text := (row["url"], row["title"], row["content"])):
            texts[row["url"]] = min(texts.get(row["url"], text), text)
    rows = insights.news_topics(spark, sample_dir).collect()
    assert to_multiset(row.url for row in rows) == to_multiset(texts)

    articles = [
        set(re.findall(r"[^\W_]+", " ".join(texts[row.url][1:]).lower()))
        for row in rows
    ]
    doc_freq = Counter(word for article in articles for word in article)
    idf = {word: math.log(len(rows) / n) for word, n in doc_freq.items()}
    vectors = np.array([[idf[word] * (word in a) for word in idf] for a in articles])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity = vectors @ vectors.T
    topics = np.array([row.topic for row in rows])
    pair_mask = ~np.eye(len(rows), dtype=bool)
    assert (
        similarity[pair_mask & (topics == topics[:, None])].mean()
        > 1.6 * similarity[pair_mask].mean()
    )
    assert set(topics) <= set(range(8)) and np.bincount(topics).max() <= len(rows) / 2
    for row in rows:
        topic_vocab = set().union(
            *(a for a, t in zip(articles, topics, strict=True) if t == row.topic)
        )
        assert len(set(row.top_terms)) == 5 and set(row.top_terms) <= topic_vocab


def test_articles_on_same_subject_share_a_topic(spark):
    posts = [
        (f"{s}{n}", f"{s}1 {s}2", f"{s}3 all {n}{s}")
        for s in "abcdefgh"
        for n in range(5)
    ]
    rows = models.discover_topics(
        create_df(spark, [*posts, ("?", "", "🚗")], POSTS_SCHEMA)
    ).collect()
    assert len({(row.url[0], row.topic) for row in rows}) == 9
    assert max(Counter(row.topic for row in rows).values()) <= len(rows) / 2


@pytest.mark.parametrize("sizes", [[300] * 4, [200] * 6, [900, 100, 100, 100]])
def test_few_or_skewed_subjects_stay_separate_and_no_topic_exceeds_half_of_corpus(
    spark, sizes
):
    posts = [
        (f"{s}/{n}", f"s{s}a s{s}b", f"s{s}c s{s}d every article")
        for s, size in enumerate(sizes)
        for n in range(size)
    ]
    rows = models.discover_topics(create_df(spark, posts, POSTS_SCHEMA)).collect()
    topic_sizes = Counter(row.topic for row in rows)
    assert max(topic_sizes.values()) <= len(rows) / 2 and set(topic_sizes) <= set(
        range(8)
    )
    assert len({(row.url[0], row.topic) for row in rows}) == len(topic_sizes)


def test_models_use_terms_found_in_only_one_training_post(spark):
    posts = [("/?board=import", "", "rare", 9), ("/?board=domestic", "", "scarce", 1)]
    train_df = create_df(spark, posts, f"{POSTS_SCHEMA}, n_comments long")
    assert all(
        row.board == row.predicted_board
        for row in models.classify_boards(train_df, train_df).collect()
    )
    low_volume, high_volume = (
        models.predict_comments(train_df, train_df).orderBy("n_comments").collect()
    )
    assert low_volume.predicted_comments < high_volume.predicted_comments


@pytest.mark.parametrize("texts", [[], ["?"], ["a", "a", "a", "!"], ["same"] * 20])
def test_discover_topics_handles_empty_or_tiny_vocabulary(spark, texts):
    posts = create_df(
        spark, [(str(n), text, "") for n, text in enumerate(texts)], POSTS_SCHEMA
    )
    rows = models.discover_topics(posts).collect()
    assert len(rows) == len(texts)
    assert all(0 <= row.topic < 8 and row.top_terms is not None for row in rows)
