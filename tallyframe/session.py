"""Session helpers: the shared work folder and small file-system operations.

Jobs that store intermediate or final data write below the folder named by
``spark.checkpoint.dir``, the folder a cluster shares between driver and
executors. A machine-local temporary folder is only used when Spark runs in
local mode and no folder is configured, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-checkpoints-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/runs/{job}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def move(spark: SparkSession, path: str, to: str) -> None:
    """Give a file or folder another name on the same file system."""
    fs, source = _fs_and_path(spark, path)
    if not fs.rename(source, _fs_and_path(spark, to)[1]):
        raise OSError(f"cannot rename {path} to {to}")


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    fs, jpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(jpath).toString())


def _marker(spark: SparkSession, path: str):
    """The file system, and the file that holds or will hold the marker ``path``.

    An empty file, left by a process that stopped while creating it, does not
    count: it stays, and the next free name is used instead.
    """
    fs, jpath = _fs_and_path(spark, path)
    again = 0
    while fs.exists(jpath) and fs.getFileStatus(jpath).getLen() == 0:
        again += 1
        _, jpath = _fs_and_path(spark, f"{path}.{again}")
    return fs, jpath


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, whole or not at all; fails if it already exists.

    The text is written under another name first.
    """
    fs, jpath = _marker(spark, path)
    if fs.exists(jpath):
        raise FileExistsError(path)
    _, draft = _fs_and_path(spark, f"{jpath.getParent()}/.{jpath.getName()}-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, jpath):
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or None when it does not exist or is empty."""
    fs, jpath = _marker(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it is missing)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))
