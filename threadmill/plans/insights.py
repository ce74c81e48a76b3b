"""Warehouse analytics on threads, commenters and topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadmill.feeds import FORUM, NEWS
from threadmill.operators.comments import get_post_texts
from threadmill.plans.common import init_run
from threadmill.reports import commenters, discussions, models, networks, terms
from threadmill.runtime import save
from threadmill.sources.inputs import Inputs

CAR_KEYWORDS = ("리콜", "전기차", "보조금", "가람결", "quorvex")


def site_board_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up post, comment and commenter counts by feed, site and board, with a grand total."""
    return discussions.rollup_by_site_and_board(Inputs(spark, data_dir).warehouse())


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stored thread's size, participants and reply delays."""
    return discussions.summarize_threads(Inputs(spark, data_dir).warehouse())


def top_threads_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most discussed posts per feed and day."""
    return discussions.get_top_threads(Inputs(spark, data_dir).warehouse())


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments by weekday and hour to help schedule collection."""
    return discussions.count_by_weekday_hour(Inputs(spark, data_dir).warehouse())


def approx_reply_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate post-to-comment delay quantiles per site to help size the recrawl window."""
    return discussions.estimate_reply_delay_quantiles(
        Inputs(spark, data_dir).warehouse()
    )


def copy_paste_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long comments duplicated across many posts."""
    return discussions.find_copy_paste_comments(Inputs(spark, data_dir).warehouse())


def forum_news_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles cited by forum posts, with the discussion activity in both feeds."""
    inputs = Inputs(spark, data_dir)
    return discussions.find_cited_articles(
        inputs.warehouse(FORUM), inputs.warehouse(NEWS)
    )


def commenter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each commenter's volume, reach, active days and top site."""
    return commenters.build_author_profiles(Inputs(spark, data_dir).warehouse())


def commenter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each commenter's activity, splitting on gaps of more than 30 minutes."""
    return commenters.sessionize_comments(Inputs(spark, data_dir).warehouse())


def commenter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for weekly cohorts of new commenters."""
    return commenters.compute_cohort_retention(Inputs(spark, data_dir).warehouse())


def approx_distinct_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily commenter sketches and use them to estimate daily and weekly distinct counts."""
    inputs, workspace = init_run(spark, data_dir)
    sketches = commenters.build_daily_author_sketches(inputs.warehouse())
    return commenters.estimate_rolling_authors(
        save(sketches, workspace.path("author_sketches"), "feed")
    )


def trending_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the title terms with the highest week-over-week growth."""
    return terms.find_trending_title_terms(Inputs(spark, data_dir).warehouse())


def keyword_mentions(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = CAR_KEYWORDS
) -> DataFrame:
    """Count the posts and comments that mention each keyword, by feed and day."""
    return terms.count_keyword_mentions(Inputs(spark, data_dir).warehouse(), keywords)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent terms in each feed's comments."""
    return terms.find_frequent_terms(Inputs(spark, data_dir).warehouse())


def news_story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster landed and stored articles into stories by transitive title and body matches."""
    inputs = Inputs(spark, data_dir)
    articles = inputs.batches(NEWS).unionByName(
        inputs.warehouse(NEWS), allowMissingColumns=True
    )
    return networks.story_clusters(articles)


def follow_up_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each forum post through its citation chain to the root post."""
    return networks.follow_up_chains(Inputs(spark, data_dir).warehouse(FORUM))


def commenter_reply_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank forum commenters by influence in the reply graph."""
    return networks.reply_rank(Inputs(spark, data_dir).warehouse(FORUM))


def commenter_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of forum commenters in the reply graph."""
    return networks.reply_communities(Inputs(spark, data_dir).warehouse(FORUM))


def board_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a domestic vs. import car classifier on stored posts and label newly landed posts."""
    inputs = Inputs(spark, data_dir)
    stored = inputs.warehouse(FORUM)
    landed = inputs.batches(FORUM)
    return models.classify_boards(
        get_post_texts(stored), models.find_new_posts(landed, stored)
    )


def comment_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on stored post texts and predict comment counts for new posts."""
    inputs = Inputs(spark, data_dir)
    stored = inputs.warehouse(FORUM)
    landed = inputs.batches(FORUM)
    training_posts = get_post_texts(stored).join(
        discussions.compute_thread_sizes(stored), "url"
    )
    new_posts = models.find_new_posts(landed, stored).join(
        discussions.compute_thread_sizes(landed), "url"
    )
    return models.predict_comments(training_posts, new_posts).select(
        "url", "n_comments", "predicted_comments"
    )


def news_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover eight topics in the stored articles and assign each article to one."""
    return models.discover_topics(
        get_post_texts(Inputs(spark, data_dir).warehouse(NEWS))
    )
