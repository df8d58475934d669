"""Streaming jobs: totals equal the batch result across a stop and resume."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from weftgraph.functions.time import hour_of_view_file
from weftgraph.streaming import viewcounts as streams

SCHEMA = "file_name string, arrived_at timestamp, line_no int, line string"


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def at(day, hour, minute=30):
    return dt.datetime(2016, 3, day, hour, minute)


# Made-up view-count files: (file name, arrival time, lines).
FILES = [
    ("views-20160301-000000-00.txt", at(1, 1), ["en A 5 1", "fr.b B 2 1", "bad line"]),
    ("views-20160301-010000-00.txt", at(1, 2), ["en A 1 1", "en.m C 3 1"]),
    ("views-20160301-000000-01.txt", at(1, 9), ["en A 100 1"]),  # 8h after its hour: late
    ("views-20160301-050000-00.txt", at(1, 6), ["en A 7 1", "en A 7 1"]),
    ("views-20160302-120000-00.txt", at(2, 13), ["de X 4 1"]),
]


def rows_of(f):
    name, arrived, lines = f
    return [(name, arrived, i + 1, line) for i, line in enumerate(lines)]


def test_code_totals_resume(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, layout = f"{root}/source", streams.StreamLayout(f"{root}/job")
    for f in FILES[:2]:
        land(spark, source, rows_of(f))
    streams.run_code_totals(spark, source, layout, max_files_per_trigger=1)
    for f in FILES[2:]:
        land(spark, source, rows_of(f))
    streams.run_code_totals(spark, source, layout, max_files_per_trigger=1)
    got = {r.code: (r.total, r.lines) for r in streams.code_totals(spark, layout).collect()}
    assert got == {"en": (120, 5), "fr.b": (2, 1), "en.m": (3, 1), "de": (4, 1)}
    assert spark.read.parquet(layout.path("quarantine")).count() == 1


def test_hourly_prefix_totals_close_hours_and_set_late_lines_aside(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, layout = f"{root}/source", streams.StreamLayout(f"{root}/job")
    for f in FILES[:3]:
        land(spark, source, rows_of(f))
    streams.run_hourly_prefix_totals(spark, source, layout, max_files_per_trigger=1)
    for f in FILES[3:]:
        land(spark, source, rows_of(f))
    streams.run_hourly_prefix_totals(spark, source, layout, max_files_per_trigger=1)
    got = {(r.hour, r.prefix): (r.total, r.lines) for r in streams.hourly_prefix_totals(spark, layout).collect()}
    assert got == {
        (at(1, 0, 0), "en"): (5, 1),
        (at(1, 0, 0), "fr"): (2, 1),
        (at(1, 1, 0), "en"): (4, 2),
        (at(1, 5, 0), "en"): (14, 2),
        (at(2, 12, 0), "de"): (4, 1),
    }
    # The early hours were closed by the watermark and written once.
    closed = spark.read.parquet(layout.path("closed_hours")).collect()
    assert {(r.hour, r.prefix) for r in closed} >= {(at(1, 0, 0), "en"), (at(1, 1, 0), "en")}
    aside = {r.reason for r in spark.read.parquet(layout.path("set_aside")).collect()}
    assert aside == {"late", "fewer than 4 fields"}


def test_hours_are_utc_in_any_session_time_zone(spark):
    names = spark.createDataFrame([("views-20160327-020000-00.txt",)], "f string")
    try:
        for zone in ("America/New_York", "Europe/Paris", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert names.select(F.unix_seconds(hour_of_view_file("f")).alias("s")).first()["s"] == 1459044000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def hourly_rows(hours):
    """One made-up line per hour of March 2016, arriving an hour later."""
    return [(f"views-201603{1 + h // 24:02d}-{h % 24:02d}0000-00.txt", at(1 + (h + 1) // 24, (h + 1) % 24), 1, "en A 1 1") for h in hours]


def test_spans_of_many_files_lose_no_on_time_line(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    layout = streams.StreamLayout(f"{root}/job")
    for span in (range(0, 60), range(60, 120)):
        rows = spark.createDataFrame(hourly_rows(reversed(span)), SCHEMA)
        rows.repartition(16, "file_name").write.mode("append").parquet(f"{root}/source")
        streams.run_hourly_prefix_totals(spark, f"{root}/source", layout)
    assert streams.hourly_prefix_totals(spark, layout).groupBy().sum("total").first()[0] == 120


def test_dropped_on_time_lines_raise(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    layout = streams.StreamLayout(f"{root}/job")
    land(spark, f"{root}/source", hourly_rows([100]))
    streams.run_hourly_prefix_totals(spark, f"{root}/source", layout)
    land(spark, f"{root}/source", hourly_rows([1]))
    with pytest.raises(streams.OnTimeRowsDropped):
        streams.run_hourly_prefix_totals(spark, f"{root}/source", layout)
