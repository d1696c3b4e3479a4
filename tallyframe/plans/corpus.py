"""Jobs over the text corpus (table ``text_lines``: one row per line of a file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import search, sketches, text
from tallyframe.operators.feed import utc_day
from tallyframe.plans.common import quarantine, store
from tallyframe.session import run_dir
from tallyframe.sources.keyed import keyed_line, parse_saved_counts, read_counts_text, write_keyed
from tallyframe.sources.lines import load_table, read_lines, write_lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "text_lines")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the whole corpus, written as one ``word<TAB>count`` file
    ordered by word (code-point order); returns the file read back."""
    out = run_dir(spark, "word_count")
    counts = text.word_count(_lines(spark, folder))
    write_keyed(counts, f"{out}/word_count", ["word"], "occurrences", single_file=True)
    return read_counts_text(spark, f"{out}/word_count", "word", "occurrences")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every word occurrence: ``line_id, word_pos, word``."""
    return text.tokenize(_lines(spark, folder))


def text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every line as UTF-8 text to a new folder and read the folder back."""
    out = run_dir(spark, "text_round_trip")
    write_lines(_lines(spark, folder), f"{out}/lines")
    return read_lines(spark, f"{out}/lines").select("line")


def strip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line without outer Unicode white space."""
    return text.strip_lines(_lines(spark, folder))


def concat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of all files, exactly as stored."""
    lines = _lines(spark, folder)
    files = [lines.select("line_id", "file_name", "line")]
    return text.concat_lines(*files)


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per source file."""
    return text.word_count_per_file(_lines(spark, folder))


def word_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each word: files it occurs in and total occurrences."""
    return text.word_file_counts(_lines(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their ranks."""
    return text.top_words(text.word_count(_lines(spark, folder)), k)


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines, lines without words, tokens and distinct words."""
    return text.corpus_summary(_lines(spark, folder))


def word_frequency_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """How many words occur exactly n times, for each n."""
    return text.frequency_spectrum(text.word_count(_lines(spark, folder)))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct words (HyperLogLog++, 0.5% standard error)."""
    return sketches.approx_distinct(
        text.words(_lines(spark, folder)), "word", out_col="distinct_words_estimate"
    )


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words holding at least 0.5% of all tokens, with estimated counts."""
    return sketches.heavy_hitters(
        text.words(_lines(spark, folder)), "word", share=0.005, k=4000,
        out_key="word", out_col="occurrences_estimate",
    )


def word_count_merge_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Add this corpus's word counts to the word counts saved by an earlier run.

    Invalid saved lines are quarantined; the merged counts are written as the
    new saved ``word<TAB>count`` output and returned as read back.
    """
    out = run_dir(spark, "word_count_merge_saved")
    saved = parse_saved_counts(
        load_table(spark, folder, "saved_outputs").where(F.col("job") == "word_count")
    )
    quarantine(saved.where(~F.col("valid")).drop("key", "value", "count", "valid"), f"{out}/quarantine")
    valid = saved.where("valid").select(F.col("key").alias("word"), F.col("count").alias("occurrences"))
    merged = text.merge_counts(valid, text.word_count(_lines(spark, folder)), "word", "occurrences")
    write_keyed(merged, f"{out}/word_count", ["word"], "occurrences")
    return read_counts_text(spark, f"{out}/word_count", "word", "occurrences")


def word_count_delta(spark: SparkSession, folder: str) -> DataFrame:
    """For each UTC day on which files landed, the words whose counts changed, old and new.

    The changes are also written as ``word<TAB>new count`` lines, a folder for each day.
    """
    out = run_dir(spark, "word_count_delta")
    lines = _lines(spark, folder).withColumn("landing_day", utc_day("landed_at"))
    counts = text.words(lines, keep=("landing_day",)).groupBy("landing_day", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    changes = store(text.count_changes(counts, "landing_day"), f"{out}/changes")
    changes.select("landing_day", keyed_line(["word"], "new_occurrences").alias("value")).write.partitionBy(
        "landing_day"
    ).text(f"{out}/text")
    return changes


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring words, how often they occur, and how much more often than by chance."""
    out = run_dir(spark, "word_collocations")
    return text.pair_lift(store(text.word_pairs(_lines(spark, folder)), f"{out}/pairs"))


def search_lines(
    spark: SparkSession, folder: str, searches: tuple[str, ...] = ("lo mor", "Straße", "ÉCOLIER 2026 x²", "ΟΔΟΣ"), k: int = 10
) -> DataFrame:
    """The ``k`` lines that match each search text best, ranked by BM25."""
    return search.search_lines(_lines(spark, folder), list(searches), k)


def word_weights_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """How characteristic each word is of its file (TF-IDF)."""
    out = run_dir(spark, "word_weights_per_file")
    lines = _lines(spark, folder)
    return text.word_weights(store(text.word_count_per_file(lines), f"{out}/counts"), lines)
