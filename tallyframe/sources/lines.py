"""Plain-text lines: loading tables of lines, reading and writing text folders."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import move, path_exists, qualified


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files or folders of text files as ``file_name, line`` rows.

    Lines end at ``\\n``; a carriage return before it is removed, as universal
    newline reading does, and any other carriage return is kept. Files in
    subfolders are read too.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(paths)
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def _check_destination(df: DataFrame, path: str, replace: bool) -> bool:
    """Refuse a destination that must stay as it is; returns whether there is one to replace."""
    spark = df.sparkSession
    target = qualified(spark, path).rstrip("/") + "/"
    for folder in {unquote(file).rsplit("/", 1)[0] for file in df.inputFiles()}:
        if f"{qualified(spark, folder)}/".startswith(target):
            raise ValueError(f"refusing to write into {path}: it holds this job's input in {folder}")
    exists = path_exists(spark, path)
    if exists and not replace:
        raise FileExistsError(f"refusing to write into existing {path}; pass replace=True")
    return exists


def write_lines(
    df: DataFrame,
    path: str,
    column: str = "line",
    single_file: bool = False,
    replace: bool = False,
    order_by: Sequence[Column] = (),
) -> None:
    """Write one text line per row of ``column`` as UTF-8, without quoting.

    With ``single_file`` the output is one part file, with its lines in the order
    of the ``order_by`` columns; the task that writes it sorts them.

    An existing destination is refused unless ``replace`` is set; one that holds the
    input of ``df`` is always refused. Replacing deletes nothing: once the new output is
    complete, the earlier one is renamed to ``<path>-replaced-<number>``.
    """
    existing = _check_destination(df, path, replace)
    if single_file:
        df = df.repartition(1)
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    out = df.select(F.col(column).cast("string").alias("value"))
    place, number = path.rstrip("/"), uuid4().hex[:12]
    written = f"{place}-new-{number}" if existing else path
    out.write.option("lineSep", "\n").text(written)
    if existing:
        move(df.sparkSession, place, f"{place}-replaced-{number}")
        move(df.sparkSession, written, place)


def read_line_table(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files as a lines table ``line_id, file_name, line_no, line``.

    ``line_id`` is unique within this read (not stable across reads);
    ``line_no`` is NULL, since a split text file has no global line numbers.
    """
    return read_lines(spark, paths).select(
        F.monotonically_increasing_id().alias("line_id"),
        "file_name",
        F.lit(None).cast("int").alias("line_no"),
        "line",
    )
