"""Streaming view counts: running totals per site code and closed hourly
totals per language prefix, over view-count files as they land.

Both jobs read a folder of parquet files with the ``hit_lines`` schema, in
the order the files land, and keep their progress in checkpoint folders, so
a stopped job resumes where it left off without losing or double-counting
a line (the file source, the state store and the sinks are exactly-once).

* :func:`run_code_totals` keeps running totals per code in Spark's state
  store and upserts every changed total into a table: each micro-batch
  writes its changed rows to its own epoch folder, overwritten if the batch
  is replayed, and :func:`code_totals` reads the latest row per code.
* :func:`run_hourly_prefix_totals` totals on-time lines per (hour, prefix),
  where the hour is named in the file name.  A line is on time when it
  arrives at most ``lateness`` after its hour ends; later lines are written
  to a side table instead.  Hours are written once closed, through an
  event-time watermark; :func:`hourly_prefix_totals` adds the hours still
  open in the state store, so it can report complete totals at any stop.

The watermark trails the latest hour seen by a minute more than ``1 hour +
lateness``, and moves between micro-batches only.  As long as no batch holds
lines that arrived before those of an earlier batch, every line the watermark
would drop is also late by the rule above.  Files that land together are read
in no set order, so they belong in one batch: leave ``max_files_per_trigger``
unset unless each file holds a later span of arrivals than the one before.  A
run that did drop on-time lines raises :class:`OnTimeRowsDropped`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weftgraph.functions.text import key_prefix
from weftgraph.functions.time import hour_of_view_file
from weftgraph.sources.loaders import parse_hit_lines
from weftgraph.sources.tables import SCHEMAS

DEFAULT_LATENESS_HOURS = 6


@dataclass(frozen=True)
class StreamLayout:
    """Where a streaming job keeps its state and writes its tables."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoints(self) -> str:
        return self.path("_checkpoints")


def hit_line_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of view-count lines from the parquet files in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS["hit_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


# ---------------------------------------------------------------- totals per code


def _upsert_epoch(table_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # One folder per micro-batch: a replayed batch overwrites its own
        # folder, so the table never counts a batch twice.
        batch.write.mode("overwrite").parquet(f"{table_dir}/epoch={epoch_id}")

    return write


def start_code_totals(
    spark: SparkSession,
    source_dir: str,
    layout: StreamLayout,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start (or resume) the running totals per code and its quarantine."""
    parsed = parse_hit_lines(hit_line_stream(spark, source_dir, max_files_per_trigger))
    totals = (
        parsed.where(F.col("reason").isNull())
        .groupBy("code")
        .agg(F.sum(F.col("hits").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("lines"))
    )
    upserts = _trigger(
        totals.writeStream.outputMode("update")
        .foreachBatch(_upsert_epoch(layout.path("code_totals")))
        .option("checkpointLocation", layout.path("_checkpoints/code_totals")),
        available_now,
        interval,
    ).start()
    rejected = _trigger(
        parsed.where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
        .writeStream.format("parquet")
        .option("path", layout.path("quarantine"))
        .option("checkpointLocation", layout.path("_checkpoints/quarantine")),
        available_now,
        interval,
    ).start()
    return [upserts, rejected]


def run_code_totals(
    spark: SparkSession,
    source_dir: str,
    layout: StreamLayout,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file that has landed, then stop; safe to call again."""
    for q in start_code_totals(spark, source_dir, layout, max_files_per_trigger):
        q.awaitTermination()


def code_totals(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Current totals per code: ``code, total, lines`` from the upsert table."""
    log = spark.read.parquet(layout.path("code_totals"))
    latest = log.groupBy("code").agg(
        F.max_by(F.struct("total", "lines"), F.col("epoch")).alias("t")
    )
    return latest.select("code", "t.total", "t.lines")


# ---------------------------------------------------------------- hourly totals per prefix


def _timed_lines(parsed: DataFrame, lateness_hours: int) -> DataFrame:
    hour = hour_of_view_file(F.col("file_name"))
    deadline = hour + F.expr(f"INTERVAL {lateness_hours + 1} HOURS")
    return parsed.select(
        "*",
        hour.alias("hour"),
        (F.col("arrived_at") <= deadline).alias("on_time"),
    )


def start_hourly_prefix_totals(
    spark: SparkSession,
    source_dir: str,
    layout: StreamLayout,
    lateness_hours: int = DEFAULT_LATENESS_HOURS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start (or resume) the hourly totals and the table of set-aside lines."""
    lines = _timed_lines(
        parse_hit_lines(hit_line_stream(spark, source_dir, max_files_per_trigger)),
        lateness_hours,
    )
    counted = lines.where(F.col("reason").isNull() & F.col("hour").isNotNull() & F.col("on_time"))
    hourly = (
        counted.withColumn("prefix", key_prefix(F.col("code")))
        .withWatermark("hour", f"{lateness_hours + 1} hours 1 minute")
        .groupBy("hour", "prefix")
        .agg(F.sum(F.col("hits").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("lines"))
    )
    closed = _trigger(
        hourly.writeStream.outputMode("append")
        .format("parquet")
        .option("path", layout.path("closed_hours"))
        .option("checkpointLocation", layout.path("_checkpoints/closed_hours")),
        available_now,
        interval,
    ).start()
    aside_reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("hour").isNull(), F.lit("no hour in file name"))
        .otherwise(F.lit("late"))
    )
    aside = _trigger(
        lines.where(
            F.col("reason").isNotNull() | F.col("hour").isNull() | ~F.coalesce("on_time", F.lit(False))
        )
        .select("file_name", "line_no", "arrived_at", "line", "hour", aside_reason.alias("reason"))
        .writeStream.format("parquet")
        .option("path", layout.path("set_aside"))
        .option("checkpointLocation", layout.path("_checkpoints/set_aside")),
        available_now,
        interval,
    ).start()
    return [closed, aside]


class OnTimeRowsDropped(RuntimeError):
    """An on-time line came in a batch after the one that closed its hour."""


def refuse_dropped_rows(query: StreamingQuery) -> None:
    """Raise if the watermark dropped rows; they passed the on-time filter."""
    dropped = sum(
        state["numRowsDroppedByWatermark"] for p in query.recentProgress for state in p["stateOperators"]
    )
    if dropped:
        raise OnTimeRowsDropped(
            f"{dropped} totals of on-time lines reached closed hours; files must be read in the order they arrived"
        )


def run_hourly_prefix_totals(
    spark: SparkSession,
    source_dir: str,
    layout: StreamLayout,
    lateness_hours: int = DEFAULT_LATENESS_HOURS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file that has landed, then stop; safe to call again."""
    for q in start_hourly_prefix_totals(
        spark, source_dir, layout, lateness_hours, max_files_per_trigger
    ):
        q.awaitTermination()
        refuse_dropped_rows(q)


def hourly_prefix_totals(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """``hour, prefix, total, lines``: closed hours plus hours still open.

    Open hours are read from the aggregation's state store, so the result is
    complete for everything that has arrived, without waiting for the
    watermark to pass the last hours.
    """
    schema = "hour timestamp, prefix string, total bigint, lines bigint"
    closed = spark.read.schema(schema).parquet(layout.path("closed_hours"))
    open_hours = (
        spark.read.format("statestore")
        .load(layout.path("_checkpoints/closed_hours"))
        .select(
            F.col("key.hour").alias("hour"),
            F.col("key.prefix").alias("prefix"),
            F.col("value.sum").alias("total"),
            F.col("value.count").alias("lines"),
        )
    )
    return closed.unionByName(open_hours)
