"""Full-text search over lines, ranked by BM25."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import lower_words
from tallyframe.plans.common import store
from tallyframe.session import run_dir


def search_lines(lines: DataFrame, searches: list[str], k: int = 10, saturation: float = 1.2, length: float = 0.75) -> DataFrame:
    """``search, rank, line_id, file_name, line, score``: up to ``k`` lines that match each search text best.

    A line's score adds up, over the distinct words of the search text, how rare
    the word is times how often the line has it, where ``saturation`` bounds the effect of
    repetition and ``length`` that of the line's length. Ties go to the smaller ``line_id``;
    lines without a word of the search text do not match.

    The words of all lines are found once. What is stored of a line is its length and
    the search words in it, so that a line's score needs no shuffle, and each task
    passes on its best ``k`` lines only. The text is fetched for the results alone.
    """
    spark = lines.sparkSession
    asked = spark.createDataFrame([(s,) for s in searches], "search string").select("search", F.array_distinct(lower_words("search")))
    wanted = dict(map(tuple, asked.collect()))
    terms = sorted({word for words in wanted.values() for word in words})
    found = lines.select("line_id", F.inline(F.array(F.struct(lower_words("line").alias("words")))))
    hits = F.filter("words", lambda word: word.isin(terms))
    weighed = store(found.select("line_id", F.size("words").alias("n_words"), hits.alias("hits")), run_dir(spark, "search"))
    total, mean = weighed.agg(F.count(F.lit(1)), F.avg(F.greatest("n_words", F.lit(0)))).first()
    with_word = weighed.select(F.explode(F.array_distinct("hits")).alias("word")).groupBy("word").count()
    rarity = {word: math.log(1 + (total - n + 0.5) / (n + 0.5)) for word, n in with_word.collect()}

    def weight(word: str) -> Column:
        n = F.size(F.filter("hits", lambda hit: hit == word))
        return rarity[word] * (saturation + 1) * n / (n + saturation * (1 - length + length * F.col("n_words") / (mean or 1)))

    scores = [
        F.struct(F.lit(search).alias("search"), sum((weight(w) for w in words if w in rarity), F.lit(0.0)).alias("score"))
        for search, words in wanted.items()
    ]
    best = Window.partitionBy("search").orderBy(F.desc(F.round("score", 9)), "line_id")
    top = (
        weighed.where(F.size("hits") > 0)
        .select("line_id", F.inline(F.array(*scores)))
        .where("score > 0")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
    )
    return lines.join(F.broadcast(top), "line_id").select("search", "rank", "line_id", "file_name", "line", "score")
