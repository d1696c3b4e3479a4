"""Word counts, follower report and matrix product from text folders to one output folder.

Layout below the output folder::

    results/<attempt>/word_count/text       one file each, in order
    results/<attempt>/follower_report/report
    results/<attempt>/matmul/text
    runs/<number>                           names the attempt of a finished run

The newest finished run is the current one. A run that stops half-way changes
nothing for readers. Earlier results stay until the folder's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import text
from tallyframe.operators.ordering import with_positions
from tallyframe.plans import graph, matrix
from tallyframe.session import list_names, read_marker, write_marker
from tallyframe.sources.keyed import write_keyed
from tallyframe.sources.lines import read_line_table

#: Each job's text output, below the folder of a run.
OUTPUTS = {"word_count": "word_count/text", "follower_report": "follower_report/report", "matmul": "matmul/text"}


def _runs(spark: SparkSession, out: str) -> list[int]:
    return sorted(int(name) for name in list_names(spark, f"{out}/runs") if name.isdigit())


def run_all(spark: SparkSession, corpus: str, edges: str, cells: str, out: str) -> DataFrame:
    """Run the three jobs over text files and make their results the current ones of ``out``.

    ``corpus``, ``edges`` and ``cells`` are folders (or globs) of text files; the
    operands of the product are the files named M.txt and N.txt. Blank edge lines
    and invalid cell lines go to a quarantine folder beside each result.
    Returns the result lines, see :func:`current_results`.
    """
    number = max(_runs(spark, out), default=0) + 1
    attempt = uuid.uuid4().hex
    work = f"{out}/results/{attempt}"
    counts = text.word_count(read_line_table(spark, corpus))
    write_keyed(counts, f"{work}/word_count/text", ["word"], "occurrences", single_file=True)
    graph.summarise_lines(read_line_table(spark, edges), f"{work}/follower_report")
    matrix.multiply_lines(read_line_table(spark, cells), f"{work}/matmul")
    write_marker(spark, f"{out}/runs/{number}", attempt)
    return current_results(spark, out)


def current_results(spark: SparkSession, out: str) -> DataFrame:
    """``job, line_no, line`` of the newest finished run's text outputs."""
    finished = (read_marker(spark, f"{out}/runs/{number}") for number in reversed(_runs(spark, out)))
    attempt = next((name for name in finished if name), None)
    if attempt is None:
        raise FileNotFoundError(f"{out} holds no finished run")
    place = [F.col("_block"), F.col("_at")]
    parts = [
        with_positions(
            spark.read.option("lineSep", "\n")
            .text(f"{out}/results/{attempt}/{path}")
            .select(
                F.lit(job).alias("job"),
                F.col("value").alias("line"),
                F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_at"),
            ),
            place,
            "line_no",
        )
        for job, path in OUTPUTS.items()
    ]
    first, *others = (part.select("job", "line_no", "line") for part in parts)
    for part in others:
        first = first.unionByName(part)
    return first
