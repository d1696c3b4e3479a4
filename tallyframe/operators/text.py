"""Text-corpus operators: tokens, word counts and corpus summaries.

A word is a maximal run of Unicode letters, numbers and underscores in the
lower-cased line (see :func:`tallyframe.functions.text.lower_words`). All
counting is a ``groupBy`` with map-side partial aggregation, so one very
frequent word is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import lower_words, strip_whitespace


def tokenize(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns, ``word_pos`` (1-based), ``word``."""
    return lines.select(
        *keep, F.posexplode(lower_words(text_col)).alias("_pos", "word")
    ).select(*keep, (F.col("_pos") + 1).cast("int").alias("word_pos"), "word")


def words(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence (``keep`` columns and ``word``)."""
    return lines.select(*keep, F.explode(lower_words(text_col)).alias("word"))


def word_count(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``word, occurrences`` over all lines; repeated lines count every time."""
    return words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def word_count_per_file(lines: DataFrame, text_col: str = "line", file_col: str = "file_name") -> DataFrame:
    """``file_name, word, occurrences`` for every file and word occurring in it."""
    return (
        words(lines, text_col, keep=(file_col,))
        .groupBy(file_col, "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def word_file_counts(lines: DataFrame, text_col: str = "line", file_col: str = "file_name") -> DataFrame:
    """``word, files, occurrences``: files holding the word next to its total count."""
    return (
        word_count_per_file(lines, text_col, file_col)
        .groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("occurrences").cast("bigint").alias("occurrences"),
        )
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The first ``k`` words by occurrences descending, ties by word ascending.

    Spark plans the ordered limit as a per-task top-k followed by one merge of
    at most ``k`` rows per task.
    """
    top = counts.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "word", "occurrences"
    )


def frequency_spectrum(counts: DataFrame, count_col: str = "occurrences", out_col: str = "words") -> DataFrame:
    """For each count n that occurs: how many keys have exactly n."""
    return counts.groupBy(F.col(count_col)).agg(F.count(F.lit(1)).alias(out_col))


def corpus_summary(lines: DataFrame, text_col: str = "line", file_col: str = "file_name") -> DataFrame:
    """One row: ``files, lines, empty_lines, tokens, distinct_words``.

    One scan and one shuffle: every line contributes a file row (flagging
    whether it has words) and one row per word; grouping by kind and key gives
    the distinct files and words, and a final global aggregate adds up.
    """
    w = lower_words(text_col)
    items = lines.select(
        F.explode(
            F.concat(
                F.array(
                    F.struct(
                        F.lit("f").alias("kind"),
                        F.col(file_col).alias("key"),
                        F.when(F.coalesce(F.size(w), F.lit(0)) <= 0, 1).otherwise(0).alias("empty"),
                    )
                ),
                F.transform(
                    F.coalesce(w, F.array().cast("array<string>")),
                    lambda x: F.struct(F.lit("w").alias("kind"), x.alias("key"), F.lit(0).alias("empty")),
                ),
            )
        ).alias("it")
    ).select("it.*")
    per_key = items.groupBy("kind", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("empty").alias("e")
    )
    is_f = F.col("kind") == "f"
    is_w = F.col("kind") == "w"
    return per_key.agg(
        F.count(F.when(is_f, 1)).alias("files"),
        F.coalesce(F.sum(F.when(is_f, F.col("n"))), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(is_f, F.col("e"))), F.lit(0)).cast("bigint").alias("empty_lines"),
        F.coalesce(F.sum(F.when(is_w, F.col("n"))), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.when(is_w, 1)).alias("distinct_words"),
    )


def strip_lines(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Each line without outer Unicode white space; blank lines stay as ''."""
    return lines.select(*keep, strip_whitespace(text_col).alias(text_col))


def concat_lines(*inputs: DataFrame) -> DataFrame:
    """All rows of all inputs by column name, duplicates kept and nothing altered."""
    if not inputs:
        raise ValueError("concat_lines needs at least one input")
    out = inputs[0]
    for other in inputs[1:]:
        out = out.unionByName(other)
    return out


def merge_counts(saved: DataFrame, new: DataFrame, key: str, count: str) -> DataFrame:
    """Add two count tables key by key; a key missing on one side adds 0.

    A union and one aggregate rather than a full outer join: both sides are
    combined map-side, and a key repeated in ``saved`` adds all its rows.
    """
    return (
        saved.select(F.col(key), F.col(count).cast("bigint").alias(count))
        .unionByName(new.select(F.col(key), F.col(count).cast("bigint").alias(count)))
        .groupBy(key)
        .agg(F.sum(count).cast("bigint").alias(count))
    )


def count_changes(counts: DataFrame, day: str) -> DataFrame:
    """``day, word, old_occurrences, new_occurrences`` from the words counted on each day.

    A word has at most one row a day, so its running total is a small window.
    """
    total = F.sum("occurrences").over(Window.partitionBy("word").orderBy(day))
    return counts.select(
        day, "word", (total - F.col("occurrences")).alias("old_occurrences"), total.alias("new_occurrences")
    )


def word_pairs(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``first_word, second_word, occurrences``: each word with the next one of its line."""
    found = lines.select(F.inline(F.array(F.struct(lower_words(text_col).alias("w"))))).where("size(w) > 1")
    pair = F.transform(
        F.sequence(F.lit(1), F.size("w") - 1),
        lambda i: F.struct(F.get("w", i - 1).alias("first_word"), F.get("w", i).alias("second_word")),
    )
    return found.select(F.inline(pair)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("occurrences"))


def pair_lift(pairs: DataFrame) -> DataFrame:
    """Add ``lift``: how much more often a pair occurs than its words would meet by chance.

    ``pairs`` is read four times, so it should be a stored table.
    """
    n = F.sum("occurrences").cast("double")
    first = pairs.groupBy("first_word").agg(n.alias("_first"))
    second = pairs.groupBy("second_word").agg(n.alias("_second"))
    everything = pairs.agg(n).scalar()
    return (
        pairs.join(first, "first_word")
        .join(second, "second_word")
        .select(
            "first_word",
            "second_word",
            "occurrences",
            (F.col("occurrences") * everything / (F.col("_first") * F.col("_second"))).alias("lift"),
        )
    )


def word_weights(counts: DataFrame, files: DataFrame, file_col: str = "file_name") -> DataFrame:
    """``file_name, word, weight``: occurrences times the log of all files over those with the word.

    ``counts`` holds the words of each file, ``files`` the names of all files,
    those without words included.
    """
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_files"))
    total = files.agg(F.count_distinct(file_col)).scalar()
    weight = F.col("occurrences") * F.ln(total / F.col("_files"))
    return counts.join(holding, "word").select(file_col, "word", weight.alias("weight"))
