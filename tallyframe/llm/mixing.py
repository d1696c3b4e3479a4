"""Mixing document sources to target weights, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.prefix import packed, random_key, running_total, unpacked
from tallyframe.plans.common import store
from tallyframe.session import run_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """How many words a mix as large as the input takes from each source.

    ``sizes`` has one row per source: ``source, source_size``. The weights are
    dealt to the sources in code-point order, null last, and repeat. A target
    stops at ``max_epochs`` times the source's size, and the others share the
    excess by weight. So a target is the weight times one common level, or the
    stop if that is lower. With the sources ordered by the level at which they
    stop, the level is the first that the source which sets it can still bear.
    Returns ``source, source_no, source_size, target``; one row per source
    is small enough for a single window.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int")
    )
    stops = Window.orderBy("stop", "source_no")
    rest = (
        F.sum("source_size").over(Window.partitionBy())
        - F.coalesce(F.sum("cap").over(stops.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    )
    level = rest / F.sum("weight").over(stops.rowsBetween(0, Window.unboundedFollowing))
    found = F.min(F.when(F.col("level") <= F.col("stop"), F.struct("stop", "source_no", "level")))
    return (
        sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
        .withColumn("cap", cap)
        .withColumn("weight", weight)
        .withColumn("stop", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", found.over(Window.partitionBy())["level"])
        .select(
            "source",
            "source_no",
            "source_size",
            F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: int = 3,
    whole_documents: bool = False,
) -> DataFrame:
    """Add to every document how often the mix takes it.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (words, not null); all its
    columns are returned, with ``source_size``, ``target``, ``copies`` (whole
    copies) and ``taken`` (words, the repeats counted), which replace columns of
    these names. Each source is read in a
    random order that only ``doc_id`` decides: in full as often as its target
    allows, and then up to the word at which the target is met. With
    ``whole_documents`` the last pass ends between documents instead, and takes
    one if at least half of it lies before that word. A document without words
    takes part in the full passes only. Rows with null ids count like others.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = store(
        source_targets(sizes, weights, max_epochs).withColumnRenamed("source", "_source"),
        run_dir(docs.sparkSession, "source-targets"),
    )
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    keyed = (
        docs.select(packed(docs), "source", "size", random_key("doc_id").alias("key"))
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("full", full)
    )
    left = F.floor("target") - F.col("full") * F.col("source_size") - F.col("before")
    if whole_documents:
        part = F.when((F.col("size") > 0) & (2 * left >= F.col("size")), F.col("size")).otherwise(0)
    else:
        part = F.greatest(F.lit(0), F.least("size", left))
    whole = ((F.col("size") > 0) & (F.col("part") == F.col("size"))).cast("int")
    mixed = (
        running_total(keyed, "source_no", "key", "size", "before", docs.count())
        .withColumn("part", part)
        .withColumn("copies", (F.col("full") + whole).cast("int"))
        .withColumn("taken", (F.col("full") * F.col("size") + F.col("part")).cast("bigint"))
    )
    return unpacked(mixed, docs.columns, ["source_size", "target", "copies", "taken"])
