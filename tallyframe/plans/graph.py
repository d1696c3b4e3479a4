"""Jobs over follower edge lists (table ``edge_lines``: one row per line of an
edge-list file, ``friend follower``) and over saved follower counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import graph, reach, sketches, text
from tallyframe.operators.feed import utc_day
from tallyframe.plans.common import quarantine, store
from tallyframe.session import run_dir
from tallyframe.sources.edges import (
    edge_problems,
    edges_with_follower,
    parse_edge_lines,
    read_edges as parse_edges,
)
from tallyframe.sources.keyed import (
    keyed_problems,
    parse_saved_counts,
    read_counts_text,
    read_keyed as parse_keyed,
    write_keyed,
)
from tallyframe.sources.lines import load_table, write_lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "edge_lines")


def _counts_and_quarantine(lines: DataFrame, out: str) -> DataFrame:
    """Followers per user. The lines are parsed once, stored in ``out``, and blank ones quarantined."""
    blank = F.col("problem") == "blank"
    kept = [F.when(blank, F.col(c)).alias(c) for c in ("line_id", "file_name", "line_no", "line", "problem")]
    parsed = store(parse_edge_lines(lines).select("friend", *kept), f"{out}/parsed")
    quarantine(parsed.where("problem is not null").drop("friend"), f"{out}/quarantine")
    return graph.follower_counts(parsed.where("problem is null"))


def _counts(lines: DataFrame) -> DataFrame:
    return graph.follower_counts(parse_edges(lines))


def write_report(summary: DataFrame, path: str) -> DataFrame:
    """Write the four report lines, in order, as one text file; returns them."""
    report = graph.follower_report(summary)
    write_lines(report, path, single_file=True, order_by=[F.col("line_no")])
    return report


def read_edges(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, friend, follower`` of every non-blank line."""
    return parse_edges(_lines(spark, folder))


def validate_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines without exactly two fields, written to a quarantine folder."""
    out = run_dir(spark, "validate_edge_lines")
    return store(edge_problems(_lines(spark, folder)), f"{out}/quarantine")


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Followers per user, saved as ``user<TAB>count`` text; blank lines quarantined."""
    out = run_dir(spark, "follower_counts")
    counts = _counts_and_quarantine(_lines(spark, folder), out)
    write_keyed(counts, f"{out}/follower_counts", ["user_id"], "followers")
    return read_counts_text(spark, f"{out}/follower_counts", "user_id", "followers")


def follower_counts_by_landing_day(spark: SparkSession, folder: str) -> DataFrame:
    """Followers that each user gained on each UTC day on which edge files landed."""
    edges = parse_edge_lines(_lines(spark, folder)).where("n_fields > 0")
    return edges.groupBy(F.col("friend").alias("user_id"), utc_day("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("new_followers")
    )


def summarise_lines(lines: DataFrame, out: str) -> DataFrame:
    """Summary of edge lines: ``out/report`` gets the four lines, ``out/summary`` the stored summary."""
    summary = store(graph.graph_summary(_counts_and_quarantine(lines, out)), f"{out}/summary")
    write_report(summary, f"{out}/report")
    return summary


def follower_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The graph summary; blank lines quarantined and the report written."""
    return summarise_lines(_lines(spark, folder), run_dir(spark, "follower_summary"))


def follower_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four report lines of the graph summary, written as one text file."""
    out = run_dir(spark, "follower_report")
    summary = store(graph.graph_summary(_counts(_lines(spark, folder))), f"{out}/summary")
    return write_report(summary, f"{out}/report")


def summary_of_saved(spark: SparkSession, saved_lines: DataFrame, out: str) -> DataFrame:
    """Summary of saved ``user<TAB>count`` lines; each valid line is one entry."""
    saved = store(parse_saved_counts(saved_lines), f"{out}/parsed")
    quarantine(saved.where(~F.col("valid")).drop("key", "value", "count", "valid"), f"{out}/quarantine")
    entries = saved.where("valid").select(F.col("key").alias("user_id"), F.col("count").alias("followers"))
    summary = store(graph.graph_summary(entries), f"{out}/summary")
    write_report(summary, f"{out}/report")
    return summary


def follower_summary_from_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Graph summary of follower counts saved earlier as ``user<TAB>count`` lines."""
    out = run_dir(spark, "follower_summary_from_saved")
    saved = load_table(spark, folder, "saved_outputs").where(F.col("job") == "follower_counts")
    return summary_of_saved(spark, saved, out)


def follower_summary_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Two jobs: save follower counts as text, then summarise the saved folder."""
    from tallyframe.sources.lines import read_lines

    out = run_dir(spark, "follower_summary_staged")
    counts = _counts_and_quarantine(_lines(spark, folder), out)
    write_keyed(counts, f"{out}/follower_counts", ["user_id"], "followers")
    saved = read_lines(spark, f"{out}/follower_counts")
    return summary_of_saved(spark, saved, f"{out}/summary_job")


def following_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users followed by each follower (out-degree)."""
    return graph.following_counts(parse_edges(_lines(spark, folder)))


def user_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Follower and following counts of every user seen."""
    return graph.user_degrees(parse_edges(_lines(spark, folder)))


def connected_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Users linked by follows, directly or through others: ``user_id, group_id, group_size``."""
    return graph.connected_groups(parse_edges(_lines(spark, folder)))


def top_followed_users(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most followed users with their ranks."""
    return graph.top_users(_counts(_lines(spark, folder)), k)


def follower_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many users have exactly n followers, for each n."""
    return graph.count_histogram(_counts(_lines(spark, folder)))


def repeated_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Directed edges found on two or more lines."""
    return graph.repeated_edges(edges_with_follower(_lines(spark, folder)))


def mutual_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct users who follow each other."""
    return graph.mutual_follows(edges_with_follower(_lines(spark, folder)))


def follow_suggestions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Up to ``k`` accounts for each user that the users they follow also follow."""
    return graph.follow_suggestions(edges_with_follower(_lines(spark, folder)), k)


def user_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each user's contacts are linked among themselves."""
    return graph.user_clustering(edges_with_follower(_lines(spark, folder)))


def follower_walk_counts(spark: SparkSession, folder: str, max_hops: int = 3) -> DataFrame:
    """Follow walks of one to ``max_hops`` steps ending at each user."""
    return graph.walk_counts(edges_with_follower(_lines(spark, folder)), max_hops)


def reach_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Users that a post of each user can reach in one to six steps, estimated."""
    return reach.reach_estimates(edges_with_follower(_lines(spark, folder)))


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each user sits in the densely linked core of the network."""
    return graph.core_numbers(edges_with_follower(_lines(spark, folder)))


def audience_overlap(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """How far the audiences of the ``k`` most followed users overlap, estimated for each pair."""
    return reach.audience_overlap(parse_edges(_lines(spark, folder)), k)


def follower_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of the follow graph with damping 0.85, stored as a table."""
    out = run_dir(spark, "follower_pagerank")
    ranks = graph.pagerank(edges_with_follower(_lines(spark, folder)))
    return store(ranks, f"{out}/ranks")


def approx_total_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct followed users."""
    return sketches.approx_distinct(
        parse_edges(_lines(spark, folder)), "friend", out_col="total_users_estimate"
    )


def approx_top_followed(spark: SparkSession, folder: str) -> DataFrame:
    """Users with at least 0.5% of all edges, with estimated follower counts."""
    return sketches.heavy_hitters(
        parse_edges(_lines(spark, folder)), "friend", share=0.005, k=4000,
        out_key="user_id", out_col="followers_estimate",
    )


def edge_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, two-field, one-field, extra-field and blank lines, self-loops."""
    parsed = parse_edge_lines(_lines(spark, folder))
    n = F.col("n_fields")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(n == 2, 1)).alias("two_field"),
        F.count(F.when(n == 1, 1)).alias("one_field"),
        F.count(F.when(n > 2, 1)).alias("extra_fields"),
        F.count(F.when(n == 0, 1)).alias("blank"),
        F.count(F.when((n >= 2) & (F.col("friend") == F.col("follower")), 1)).alias("self_loops"),
    )


def keyed_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write follower counts as ``user<TAB>count`` lines and read them back."""
    out = run_dir(spark, "keyed_round_trip")
    write_keyed(_counts(_lines(spark, folder)), f"{out}/follower_counts", ["user_id"], "followers")
    return read_counts_text(spark, f"{out}/follower_counts", "user_id", "followers")


def read_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Saved ``key<TAB>value`` lines of all jobs as columns; invalid lines reported."""
    out = run_dir(spark, "read_keyed")
    saved = load_table(spark, folder, "saved_outputs")
    quarantine(keyed_problems(saved), f"{out}/quarantine")
    return parse_keyed(saved)


def follower_counts_merge_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Add new follower counts to the counts saved by an earlier run."""
    out = run_dir(spark, "follower_counts_merge_saved")
    lines = load_table(spark, folder, "saved_outputs").where(F.col("job") == "follower_counts")
    saved = store(parse_saved_counts(lines), f"{out}/parsed")
    quarantine(saved.where(~F.col("valid")).drop("key", "value", "count", "valid"), f"{out}/quarantine")
    valid = saved.where("valid").select(F.col("key").alias("user_id"), F.col("count").alias("followers"))
    merged = text.merge_counts(valid, _counts(_lines(spark, folder)), "user_id", "followers")
    write_keyed(merged, f"{out}/follower_counts", ["user_id"], "followers")
    return read_counts_text(spark, f"{out}/follower_counts", "user_id", "followers")
