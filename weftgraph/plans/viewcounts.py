"""View-count jobs: parse hourly view-count lines and total hits.

Lines read ``code title hits bytes``; the code's text before its first dot
is the language prefix (``fr.m.d`` -> ``fr``).  Invalid lines are set aside
by :func:`weftgraph.sources.loaders.load_hit_lines`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.operators import rollups
from weftgraph.session import scratch_path, written
from weftgraph.sources.loaders import load_hit_lines as _load_hit_lines
from weftgraph.sources.tables import read_table

PREVIEW_LINES = 100
PREVIEW_FIELD = 3


def hit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, typed view-count records of ``data_dir``."""
    return _load_hit_lines(read_table(spark, data_dir, "hit_lines")).rows


def load_hit_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed records of all valid view-count lines, repeats included.

    The records and the set-aside lines (with their reason) are written as
    tables to ``out_dir`` or a fresh folder; the written records are returned.
    """
    return _load_hit_lines(read_table(spark, data_dir, "hit_lines")).save(out_dir, "hit_records").rows


def field_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field 3 of the first 100 lines in arrival order: ``pos, value``."""
    lines = read_table(spark, data_dir, "hit_lines")
    return rollups.field_preview(
        lines, "line", PREVIEW_FIELD, PREVIEW_LINES, ["arrived_at", "file_name", "line_no", "line"]
    )


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hits per exact site code."""
    return rollups.sum_by_key(hit_records(spark, data_dir), "code", "hits").select("code", "total")


def sum_by_key_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hits per language prefix of the site code."""
    return rollups.sum_by_prefix(hit_records(spark, data_dir), "code", "hits").select(
        "prefix", "total"
    )


def code_share_of_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's hits and its share of its prefix's hits."""
    return rollups.share_of_prefix(hit_records(spark, data_dir), "code", "hits")


@dataclass
class RollupResult:
    table: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> RollupResult:
    """Totals per code and per prefix in one table (``level, key, total, lines``).

    The prefix totals are summed from the written code totals.  Both totals
    and the quarantined lines are written as tables to ``out_dir`` or a fresh
    folder.
    """
    out_dir = out_dir or scratch_path(spark, "view-counts")
    loaded = _load_hit_lines(read_table(spark, data_dir, "hit_lines"))
    by_code = written(rollups.sum_by_key(loaded.rows, "code", "hits"), out_dir, "by_code")
    by_prefix = by_code.groupBy(F.substring_index("code", ".", 1).alias("key")).agg(
        F.sum("total").alias("total"), F.sum("lines").alias("lines")
    )
    by_prefix = written(by_prefix, out_dir, "by_prefix")
    table = by_code.select(
        F.lit("code").alias("level"), F.col("code").alias("key"), "total", "lines"
    ).unionByName(by_prefix.select(F.lit("prefix").alias("level"), "key", "total", "lines"))
    reports = {"by_code": by_code, "by_prefix": by_prefix, "quarantine": written(loaded.rejected, out_dir, "quarantine")}
    return RollupResult(table, reports)


def view_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit totals per site code and per language prefix."""
    return rollup(spark, data_dir).table


# ---------------------------------------------------------------- reference SQL
# The same results in plain SQL over a table named hit_lines (1-based lists).

_VALID_HIT_RECORDS = """hit_records AS (
  SELECT file_name, line_no, arrived_at, fs[1] AS code, fs[2] AS title,
         TRY_CAST(fs[3] AS INTEGER) AS hits, fs[4] AS extra
  FROM (SELECT *, string_split(line, ' ') AS fs FROM hit_lines) AS split_lines
  WHERE len(fs) >= 4
    AND regexp_full_match(fs[3], '[+-]?[0-9]+')
    AND TRY_CAST(fs[3] AS HUGEINT) BETWEEN -2147483648 AND 2147483647)"""

HIT_RECORDS_SQL = f"""WITH {_VALID_HIT_RECORDS}
SELECT file_name, line_no, timezone('UTC', arrived_at) AS arrived_at, code, title, hits, extra
FROM hit_records"""

TOTALS_BY_CODE_SQL = f"""WITH {_VALID_HIT_RECORDS}
SELECT code, CAST(sum(hits) AS BIGINT) AS total FROM hit_records GROUP BY code"""

TOTALS_BY_PREFIX_SQL = f"""WITH {_VALID_HIT_RECORDS}
SELECT split_part(code, '.', 1) AS prefix, CAST(sum(hits) AS BIGINT) AS total
FROM hit_records GROUP BY 1"""

CODE_SHARE_OF_PREFIX_SQL = f"""WITH {_VALID_HIT_RECORDS},
by_code AS (SELECT code, split_part(code, '.', 1) AS prefix, CAST(sum(hits) AS BIGINT) AS total
            FROM hit_records GROUP BY 1, 2),
by_prefix AS (SELECT prefix, CAST(sum(total) AS BIGINT) AS prefix_total FROM by_code GROUP BY 1)
SELECT code, prefix, total, prefix_total,
       CASE WHEN prefix_total <> 0 THEN total / prefix_total END AS share
FROM by_code JOIN by_prefix USING (prefix)"""

ROLLUP_BY_CODE_AND_PREFIX_SQL = f"""WITH {_VALID_HIT_RECORDS}
SELECT 'code' AS level, code AS key, CAST(sum(hits) AS BIGINT) AS total, count(*) AS lines
FROM hit_records GROUP BY code
UNION ALL
SELECT 'prefix', split_part(code, '.', 1), CAST(sum(hits) AS BIGINT), count(*)
FROM hit_records GROUP BY 2"""

FIELD_PREVIEW_SQL = """SELECT CAST(row_number() OVER (ORDER BY arrived_at, file_name, line_no, line) AS INTEGER) AS pos,
       string_split(line, ' ')[4] AS value
FROM hit_lines ORDER BY arrived_at, file_name, line_no, line LIMIT 100"""
