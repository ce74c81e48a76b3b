"""Graph reports on duplicate articles, links between posts and replies between authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, regexp_extract, when

from threadmill.functions.identity import digest
from threadmill.operators.comments import select_complete_comments
from threadmill.operators.communities import find_communities
from threadmill.operators.graphs import connected_components, trace_roots
from threadmill.operators.page_rank import page_rank
from threadmill.operators.skew import salted_lookup
from threadmill.reports.discussions import extract_body_links
from threadmill.runtime import keeps_only_result, materialize

_MENTION_PATTERN = r"\A@([^ ]+) "


def _label_by_min_node(members: DataFrame, group_col: str) -> DataFrame:
    """Label each `node` with the `smallest` node in its group and the group's `size`."""
    groups = members.groupBy(group_col).agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    return salted_lookup(members, groups, [group_col], "left").drop(group_col)


@keeps_only_result
def story_clusters(articles: DataFrame) -> DataFrame:
    """Cluster articles into connected components, linked by identical titles or bodies.

    Each duplicate is linked only to the smallest URL with the same text, so the edge count is
    linear rather than quadratic in the number of duplicates.
    """
    text_hashes = materialize(
        articles.filter("url IS NOT NULL")
        .unpivot("url", ["title", "content"], "field", "text")
        .select(
            "url", when(col("text") != "", digest("field", "text")).alias("text_key")
        )
        .distinct()
    )
    valid_hashes = text_hashes.filter("text_key IS NOT NULL")
    min_urls = valid_hashes.groupBy("text_key").agg(F.min("url").alias("first_url"))
    edges = salted_lookup(valid_hashes, min_urls, ["text_key"]).selectExpr(
        "first_url AS a", "url AS b"
    )
    members = (
        text_hashes.selectExpr("url AS node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .select("node", coalesce("component", "node").alias("story"))
    )
    return _label_by_min_node(materialize(members), "story").toDF(
        "url", "story_url", "story_size"
    )


@keeps_only_result
def follow_up_chains(posts: DataFrame) -> DataFrame:
    """Return each post's parent, root and depth in its follow-up chain, for one feed.

    A post's parent is the smallest URL among the other posts it links to. If a chain leads to
    a cycle, `root_url` and `depth` are null.
    """
    urls = posts.select("url").dropna().distinct()
    parents = materialize(
        salted_lookup(
            extract_body_links(posts).filter("link != url"), urls.toDF("link"), ["link"]
        )
        .groupBy("url")
        .agg(F.min("link").alias("parent_url"))
    )
    roots = trace_roots(parents.toDF("node", "parent")).withColumnRenamed("node", "url")
    return (
        urls.join(parents, "url", "left")
        .join(roots, "url", "left")
        .selectExpr(
            "url",
            "parent_url",
            "IF(parent_url IS NULL, url, root) AS root_url",
            "CAST(IF(parent_url IS NULL, 0, depth) AS INT) AS depth",
        )
    )


def build_reply_edges(stored: DataFrame) -> DataFrame:
    """Build `source` to `target` author edges for one feed, with the reply count as `weight`.

    A reply starts with `@name `, and the mentioned author must have commented on the same post.
    """
    comments = select_complete_comments(stored).filter("c_author != ''")
    mentions = (
        comments.withColumn("target", regexp_extract("c_content", _MENTION_PATTERN, 1))
        .filter("startswith(c_content, '@') AND target != '' AND target != c_author")
        .distinct()
    )
    participants = comments.selectExpr("url", "c_author AS target").distinct()
    return (
        salted_lookup(mentions, participants, ["url", "target"])
        .groupBy(col("c_author").alias("source"), "target")
        .agg(count("*").alias("weight"))
    )


def _count_replies(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, got)"
    )
    return endpoints.groupBy("node").agg(
        F.sum("sent").alias("n_sent"), F.sum("got").alias("n_received")
    )


@keeps_only_result
def reply_rank(stored: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute a PageRank influence `score` for each author who sent or received a reply."""
    edges = materialize(build_reply_edges(stored))
    ranked = _count_replies(edges).join(page_rank(edges, damping), "node")
    return ranked.withColumnRenamed("node", "c_author")


@keeps_only_result
def reply_communities(stored: DataFrame) -> DataFrame:
    """Detect author communities in the reply graph, labeling each by its minimum author name."""
    edges = materialize(build_reply_edges(stored))
    members = find_communities(edges.toDF("a", "b", "weight"))
    return (
        _count_replies(edges)
        .join(_label_by_min_node(members, "community"), "node")
        .selectExpr(
            "node AS c_author",
            "n_sent + n_received AS n_replies",
            "smallest AS community",
            "size AS community_size",
        )
    )
