"""Compares fresh results of all workloads with the text output of an earlier run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import graph, matrix, text
from tallyframe.plans.common import quarantine, store
from tallyframe.plans.matrix import operands_by_tag
from tallyframe.session import run_dir
from tallyframe.sources.edges import read_edges
from tallyframe.sources.keyed import parse_saved_cells, parse_saved_counts
from tallyframe.sources.lines import load_table


def differences(saved: DataFrame, fresh: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """``key, saved_value, fresh_value, difference`` of the keys on which two results do not agree.

    Both have ``key`` and ``value``; a key's values are added up on each side. Values
    agree if they are within ``tolerance`` of each other, absolutely or relative to the
    larger one. One aggregate, without a join; a key is ``missing`` (only saved), ``new``
    (only fresh) or ``changed``.
    """
    both = saved.select("key", F.col("value").alias("old"), F.lit(None).alias("new")).unionByName(
        fresh.select("key", F.lit(None).alias("old"), F.col("value").alias("new"))
    )
    old, new = F.col("old").cast("double"), F.col("new").cast("double")
    apart = F.abs(old - new)
    kind = (
        F.when(F.col("new").isNull(), "missing")
        .when(F.col("old").isNull(), "new")
        .when((F.col("old") != F.col("new")) & (apart > tolerance) & (apart > tolerance * F.greatest(F.abs(old), F.abs(new))), "changed")
    )
    summed = both.groupBy("key").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    return summed.select("key", old.alias("saved_value"), new.alias("fresh_value"), kind.alias("difference")).where(
        "difference is not null"
    )


def compare_saved_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every difference between the saved outputs and results computed now, by job and key.

    Saved lines that cannot be read are quarantined.
    """
    out = run_dir(spark, "compare_saved_results")
    lines = load_table(spark, folder, "saved_outputs")
    cells = F.col("job") == "partial_products"
    counts = store(parse_saved_counts(lines.where(~cells)), f"{out}/counts")
    products = store(parse_saved_cells(lines.where(cells)), f"{out}/products")
    for parsed, name in ((counts, "counts"), (products, "products")):
        quarantine(parsed.where("not valid").select(*lines.columns), f"{out}/quarantine-{name}")
    m, n = operands_by_tag(spark, folder, out)
    index = F.concat("row_idx", F.lit(","), "col_idx").alias("key")
    words = text.word_count(load_table(spark, folder, "text_lines"))
    followers = graph.follower_counts(read_edges(load_table(spark, folder, "edge_lines")))
    parts = {
        "word_count": differences(
            counts.where("valid and job = 'word_count'").select("key", F.col("count").alias("value")),
            words.select(F.col("word").alias("key"), F.col("occurrences").alias("value")),
        ),
        "follower_counts": differences(
            counts.where("valid and job = 'follower_counts'").select("key", F.col("count").alias("value")),
            followers.select(F.col("user_id").alias("key"), F.col("followers").alias("value")),
        ),
        "partial_products": differences(
            products.where("valid").select(index, "value"), matrix.multiply(m, n).select(index, "value"), tolerance=1e-9
        ),
    }
    first, *others = (part.select(F.lit(job).alias("job"), "*") for job, part in parts.items())
    for part in others:
        first = first.unionByName(part)
    return first
