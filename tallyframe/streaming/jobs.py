"""Streaming jobs over folders where input files land.

Each ``start_*`` function takes a streaming DataFrame of input rows (see
:func:`landed_rows`), an output folder and a checkpoint folder, and returns
the running :class:`~pyspark.sql.streaming.StreamingQuery`. Restarting with
the same folders resumes from the saved progress. Each ``current_*``
function reads the committed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyframe.operators import feed as feed_ops
from tallyframe.operators import graph, matrix, text
from tallyframe.sources.cells import matrix_cells, parse_cell_lines, rejected_lines
from tallyframe.sources.edges import edge_problems, read_edges
from tallyframe.streaming.commits import CommitLog, exactly_once, keyed_writer, put

WORD_COUNTS = "word string, occurrences bigint, batch_id bigint"
FOLLOWER_COUNTS = "user_id string, followers bigint, batch_id bigint"

_DAY_MICROS = 86_400_000_000


def landed_rows(
    spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files landing in ``landing`` (a folder or a glob of folders), oldest first.

    A micro-batch takes all files that have landed, or ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool, name: str,
           partitions: int | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query.

    ``partitions`` sets the query's shuffle (and state-store) partitions. A
    streaming query copies the session's settings when it starts and keeps
    its state partition count in its checkpoint, so the setting is applied
    only while starting and the session's own value is put back afterwards.
    """
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    if name:
        writer = writer.queryName(name)
    if partitions is None:
        return writer.start()
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def _quarantine_stream(rows: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        rows.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


# Word counts ---------------------------------------------------------------

def start_word_count(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                     name: str | None = None, compact_every: int = 10,
                     partitions: int | None = None) -> StreamingQuery:
    """Running word counts: Spark's state store keeps the totals and each batch
    commits the words whose count changed (plus a full snapshot every
    ``compact_every`` batches)."""
    log = CommitLog(lines.sparkSession, out)
    write = keyed_writer(log, "counts", WORD_COUNTS, ["word"], ["occurrences"], compact_every)
    return _start(text.word_count(lines), "update", exactly_once(log, write), checkpoint, available_now, name,
                  partitions)


def current_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """The committed word counts: for each word, its latest total."""
    return CommitLog(spark, out).read_current("counts", WORD_COUNTS, ["word"], ["occurrences"])


# Follower counts and summary -------------------------------------------------

def start_follower_counts(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                          name: str | None = None, compact_every: int = 10,
                          partitions: int | None = None) -> list[StreamingQuery]:
    """Running follower counts, plus a second query that quarantines blank lines."""
    log = CommitLog(lines.sparkSession, out)
    write = keyed_writer(log, "counts", FOLLOWER_COUNTS, ["user_id"], ["followers"], compact_every)

    counts = graph.follower_counts(read_edges(lines))
    blank = edge_problems(lines).where(F.col("problem") == "blank")
    return [
        _start(counts, "update", exactly_once(log, write), f"{checkpoint}/counts", available_now, name, partitions),
        _quarantine_stream(blank, f"{out}/quarantine", f"{checkpoint}/quarantine", available_now),
    ]


def current_follower_counts(spark: SparkSession, out: str) -> DataFrame:
    """The committed follower counts: for each user, the latest total."""
    return CommitLog(spark, out).read_current("counts", FOLLOWER_COUNTS, ["user_id"], ["followers"])


SUMMARY_SCHEMA = (
    "total_relationships bigint, total_users bigint, max_followers bigint, max_user string, "
    "min_followers bigint, min_user string, batch_id bigint"
)


def start_follower_summary(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                           name: str | None = None, partitions: int | None = None) -> list[StreamingQuery]:
    """Running graph summary: the counts are kept in Spark's state store and
    each batch summarises the whole counts table, then commits the summary
    and the four report lines."""
    spark = lines.sparkSession
    log = CommitLog(spark, out)

    def write(df, batch_id, attempt):
        summary = graph.graph_summary(df)
        put(summary, attempt, "summary", batch_id)
        stored = spark.read.parquet(f"{attempt}/summary").drop("batch_id")
        graph.follower_report(stored).orderBy("line_no").select("line").coalesce(1).write.text(
            f"{attempt}/report"
        )

    counts = graph.follower_counts(read_edges(lines))
    blank = edge_problems(lines).where(F.col("problem") == "blank")
    return [
        _start(counts, "complete", exactly_once(log, write), f"{checkpoint}/summary", available_now, name,
               partitions),
        _quarantine_stream(blank, f"{out}/quarantine", f"{checkpoint}/quarantine", available_now),
    ]


def current_follower_summary(spark: SparkSession, out: str) -> DataFrame:
    """The summary committed by the latest batch (the empty summary before any)."""
    log = CommitLog(spark, out)
    last = log.last()
    if last is None:
        empty = spark.createDataFrame([], "user_id string, followers bigint")
        return graph.graph_summary(empty)
    return spark.read.parquet(f"{last['attempt']}/summary").drop("batch_id")


# Matrix product --------------------------------------------------------------

CELL_SCHEMA = "row_idx bigint, col_idx bigint, value double, batch_id bigint"


def start_matmul(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                 name: str | None = None, compact_every: int = 10) -> StreamingQuery:
    """Running M x N of cells arriving in any order.

    Each batch stores its new cells and the change of the product:
    dM x (N_old + dN) + M_old x dN, summed per result cell. The product is
    the sum of the committed changes. Every ``compact_every`` batches the cells and
    the changes so far are added up per coordinate and stored as a snapshot.
    """
    spark = lines.sparkSession
    log = CommitLog(spark, out)

    def write(df, batch_id, attempt):
        # The lines are parsed once; only those with a problem are needed again as text.
        bad_line = F.when(F.col("problem").isNotNull(), F.col("line"))
        parse_cell_lines(df).withColumn("line", bad_line).write.parquet(f"{attempt}/parsed")
        parsed = spark.read.parquet(f"{attempt}/parsed")
        put(rejected_lines(parsed), attempt, "quarantine", batch_id)
        cells = matrix_cells(parsed)
        put(matrix.combine(matrix.operand(cells, "M")), attempt, "m", batch_id)
        put(matrix.combine(matrix.operand(cells, "N")), attempt, "n", batch_id)
        dm = spark.read.parquet(f"{attempt}/m")
        dn = spark.read.parquet(f"{attempt}/n")
        old_m = log.read("m", CELL_SCHEMA)
        old_n = log.read("n", CELL_SCHEMA)
        change = (
            matrix.partial_products(dm, old_n.unionByName(dn))
            .unionByName(matrix.partial_products(old_m, dn))
            .groupBy("row_idx", "col_idx")
            .agg(F.sum("value").alias("value"))
        )
        put(change, attempt, "product", batch_id)
        if (batch_id + 1) % compact_every:
            return {}
        for part in ("m", "n", "product"):
            rows = log.read(part, CELL_SCHEMA).unionByName(spark.read.parquet(f"{attempt}/{part}"))
            put(matrix.combine(rows), attempt, f"{part}-snapshot", batch_id)
        return {"snapshot": True}

    return _start(lines, "append", exactly_once(log, write), checkpoint, available_now, name)


def current_product(spark: SparkSession, out: str) -> DataFrame:
    """The product of all committed cells."""
    return matrix.combine(CommitLog(spark, out).read("product", CELL_SCHEMA))


# Daily new followers with late-row dropping -------------------------------------

EVENT_SCHEMA = "follow_id bigint, user_id string, day date, batch_id bigint"


def _judged(df: DataFrame, batch_id: int, attempt: str, last: dict | None, delay_days: int) -> tuple[DataFrame, int | None]:
    """A batch with a ``late`` column, as stored, and the greatest event time so far; late rows are reported.

    ``last`` is the record of the batch before, which names the greatest event time until then.
    """
    before = last["watermark"] if last else None
    put(feed_ops.mark_late(df, delay_days, initial=before), attempt, "marked", batch_id)
    stored = df.sparkSession.read.parquet(f"{attempt}/marked")
    stored.where("late").drop("late", "batch_id").write.parquet(f"{attempt}/late")
    seen = [t for t in (before, stored.agg(F.max(F.unix_micros("followed_at"))).first()[0]) if t is not None]
    return stored, max(seen, default=None)


def start_daily_new_followers(feed: DataFrame, out: str, checkpoint: str, delay_days: int = 3,
                              available_now: bool = True, name: str | None = None,
                              compact_every: int = 10) -> StreamingQuery:
    """Daily new followers from a feed delivered in ``received_at`` order.

    A row is late when its ``followed_at`` is more than ``delay_days`` before
    the greatest ``followed_at`` delivered strictly earlier; late rows are
    reported, not counted. The greatest event time so far travels in the
    commit record, and rows within a batch are judged against the earlier
    deliveries of the same batch too, so batch sizes do not change the
    result. A day's counts are written to ``final`` once every later row of
    that day would be late. Its events are then left out of the next snapshot, so a
    batch reads only the events of days that are still open.
    """
    spark = feed.sparkSession
    log = CommitLog(spark, out)
    delay = delay_days * _DAY_MICROS

    def write(df, batch_id, attempt):
        last = log.last()
        prev_final = last["final_before"] if last else None
        stored, w = _judged(df, batch_id, attempt, last, delay_days)
        kept = stored.where(~F.col("late") & F.col("followed_at").isNotNull()).select(
            "follow_id", F.col("friend").alias("user_id"), feed_ops.utc_day("followed_at").alias("day")
        )
        put(kept, attempt, "events", batch_id)
        # Days that ended at least delay before the watermark can no longer change.
        final_before = None if w is None else (w - delay) // _DAY_MICROS
        closes = final_before is not None and (prev_final is None or final_before > prev_final)
        record = {"watermark": w, "final_before": final_before if closes else prev_final}
        if not closes and (batch_id + 1) % compact_every:
            return record
        events = log.read("events", EVENT_SCHEMA).unionByName(spark.read.parquet(f"{attempt}/events"))
        closed = F.unix_date("day") < F.lit(record["final_before"])
        if closes:
            _per_day(events.where(closed)).write.parquet(f"{attempt}/final")
            record["final"] = True
        still_open = events.where(~F.coalesce(closed, F.lit(False)))
        put(still_open.drop("batch_id"), attempt, "events-snapshot", batch_id)
        return record | {"snapshot": True}

    return _start(feed, "append", exactly_once(log, write), checkpoint, available_now, name)


def _per_day(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id", "day").agg(F.count_distinct("follow_id").alias("new_followers"))


def current_daily_new_followers(spark: SparkSession, out: str) -> DataFrame:
    """Counts over every kept event so far (final days and still-open days)."""
    log = CommitLog(spark, out)
    still_open = _per_day(log.read("events", EVENT_SCHEMA))
    final = [f"{r['attempt']}/final" for r in log.committed() if r.get("final")]
    return still_open.unionByName(spark.read.schema(still_open.schema).parquet(*final)) if final else still_open


# Bursts of follows ------------------------------------------------------------

BURST_SCHEMA = (
    "follow_id bigint, user_id string, first_follow timestamp, last_follow timestamp, new_followers bigint, batch_id bigint"
)


def start_follow_bursts(feed: DataFrame, out: str, checkpoint: str, gap_minutes: int = 10, delay_days: int = 3,
                        available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Bursts of follows: runs of follows of one account with no gap above ``gap_minutes``.

    The feed arrives in ``received_at`` order; late rows are judged and reported as in
    :func:`start_daily_new_followers`. A burst is written to ``final`` once every row
    that could still extend it would be late. A batch carries over the events of the last
    ``delay_days``, by their ids, so that copies delivered again do not count, and
    what is older of a burst that may go on as one row. So what is kept does not grow
    with the feed, even if an account's burst never ends.
    """
    spark = feed.sparkSession
    log = CommitLog(spark, out)
    gap = gap_minutes * 60_000_000

    def write(df, batch_id, attempt):
        stored, w = _judged(df, batch_id, attempt, log.last(), delay_days)
        at = F.col("followed_at")
        new = stored.where(~F.col("late") & at.isNotNull()).select(
            "follow_id", F.col("friend").alias("user_id"), at.alias("first_follow"), at.alias("last_follow"),
            F.lit(1).cast("bigint").alias("new_followers"),
        )
        before = log.read("open", BURST_SCHEMA).drop("batch_id")
        single = before.where("follow_id is not null").unionByName(new).dropDuplicates(["follow_id"])
        # Rows from this time on can still arrive.
        edge = F.lit(None if w is None else w - delay_days * _DAY_MICROS).cast("bigint")
        old = F.coalesce(F.unix_micros("first_follow") < edge, F.lit(False))
        started = before.where("follow_id is null").unionByName(single.where(old)).drop("follow_id")
        put(feed_ops.bursts(started, gap), attempt, "old", batch_id)
        found = spark.read.parquet(f"{attempt}/old").drop("batch_id")
        over = F.unix_micros("last_follow") + gap < edge
        found.where(over).write.parquet(f"{attempt}/final")
        going_on = found.where(~over).withColumn("follow_id", F.lit(None).cast("bigint"))
        put(single.where(~old).unionByName(going_on), attempt, "open-snapshot", batch_id)
        return {"watermark": w, "snapshot": True}

    return _start(feed, "append", exactly_once(log, write), checkpoint, available_now, name)


def current_follow_bursts(spark: SparkSession, out: str, gap_minutes: int = 10) -> DataFrame:
    """All bursts so far: those that can no longer change, and those still open."""
    log = CommitLog(spark, out)
    still_open = feed_ops.bursts(log.read("open", BURST_SCHEMA), gap_minutes * 60_000_000)
    final = [f"{r['attempt']}/final" for r in log.committed()]
    return still_open.unionByName(spark.read.schema(still_open.schema).parquet(*final)) if final else still_open


def late_rows(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The rows dropped as late so far."""
    paths = [f"{r['attempt']}/late" for r in CommitLog(spark, out).committed()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
