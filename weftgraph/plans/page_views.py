"""Daily view totals per page from hourly view-count files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weftgraph.functions.time import hour_of_view_file
from weftgraph.operators.ordering import top_k_per_group
from weftgraph.session import scratch_path, written
from weftgraph.sources.loaders import load_hit_lines
from weftgraph.sources.tables import read_table

TOP_PAGES = 10
TRENDING_PAGES, USUAL_DAYS = 20, 7


@dataclass
class DailyViews:
    table: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def daily_views(lines: DataFrame) -> DataFrame:
    """``day, code, title, total, hours`` from typed view-count records.

    ``hours`` counts the hours of the day in which the page has a record.
    """
    hour = hour_of_view_file("file_name")
    hourly = lines.groupBy(F.to_date(hour).alias("day"), hour.alias("hour"), "code", "title").agg(F.sum(F.col("hits").cast("bigint")).alias("total"))
    return hourly.groupBy("day", "code", "title").agg(F.sum("total").alias("total"), F.count("hour").cast("int").alias("hours"))


def _written_by_day(rows: DataFrame, path: str) -> DataFrame:
    # Rows of a day meet in few tasks, so that its folder has few files; a large day is split.
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _daily_table(spark: SparkSession, data_dir: str, out_dir: str) -> DailyViews:
    """Daily totals per page, written by day, beside the invalid lines.

    A file can be delivered again: lines equal in file, line number and text are
    one line.
    """
    lines = read_table(spark, data_dir, "hit_lines").groupBy("file_name", "line_no", "line").agg(F.min("arrived_at").alias("arrived_at"))
    loaded = load_hit_lines(lines).save(out_dir, "hit_records")
    return DailyViews(_written_by_day(daily_views(loaded.rows), f"{out_dir}/daily_views"), {"quarantine": loaded.rejected})


def daily_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DailyViews:
    """Daily totals per page, each delivered line counted once.

    The totals are written to ``out_dir`` or a fresh folder, in one folder per
    day, so that a day can be read alone; the invalid lines and each day's most
    viewed pages are written beside them.
    """
    out_dir = (out_dir or scratch_path(spark, "daily-page-views")).rstrip("/")
    daily = _daily_table(spark, data_dir, out_dir)
    busiest = top_k_per_group(daily.table, ["day"], TOP_PAGES, [F.desc("total"), "code", "title"], salt_by="title")
    daily.reports["top_pages"] = written(busiest, out_dir, "top_pages")
    return daily


def trending(views: DataFrame, k: int = TRENDING_PAGES, days: int = USUAL_DAYS) -> DataFrame:
    """``day, rank, code, title, total, usual``: each day's ``k`` pages furthest above their usual views.

    ``views`` has one row ``day, code, title, total`` per page and day.  ``usual``
    is the page's mean over the ``days`` days before, those without views
    included.  The table's first ``days`` days have too little history, and no rows.
    """
    number = F.unix_date("day")
    # A page has at most one row a day, so its window stays small however often it is viewed.
    before = Window.partitionBy("code", "title").orderBy(number).rangeBetween(-days, -1)
    compared = views.where("day is not null").withColumn("before", F.coalesce(F.sum("total").over(before), F.lit(0)))
    start = views.agg(F.date_add(F.min("day"), days).alias("start")).first()["start"]
    # Whole numbers order the pages, so that equal gains are ties.
    gain = F.col("total") * days - F.col("before")
    above = compared.where((F.col("day") >= F.lit(start).cast("date")) & (gain > 0))
    best = top_k_per_group(above, ["day"], k, [gain.desc(), "code", "title"], salt_by="title")
    return best.select("day", "rank", "code", "title", "total", (F.col("before") / days).alias("usual"))


def trending_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DailyViews:
    """Trending pages from raw view-count lines, written in one folder per day.

    The daily totals and the invalid lines are written beside them.
    """
    out_dir = (out_dir or scratch_path(spark, "trending-pages")).rstrip("/")
    daily = _daily_table(spark, data_dir, out_dir)
    table = _written_by_day(trending(daily.table), f"{out_dir}/trending_pages")
    return DailyViews(table, daily.reports | {"daily_views": daily.table})


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's 20 pages viewed far more than in the week before."""
    return trending_report(spark, data_dir).table


def daily_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """View totals per day, site code and page title."""
    return daily_report(spark, data_dir).table


# ---------------------------------------------------------------- reference SQL
# The same result in plain SQL over a table named hit_lines.

_VALID = """WITH line AS (SELECT DISTINCT file_name, line_no, line FROM hit_lines),
split AS (SELECT file_name, string_split(line, ' ') AS f FROM line),
valid AS (SELECT CAST(strptime(substr(file_name, 7, 8), '%Y%m%d') AS DATE) AS day, substr(file_name, 16, 2) AS hour, f[1] AS code, f[2] AS title, TRY_CAST(f[3] AS INTEGER) AS hits
          FROM split WHERE len(f) >= 4 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)"""

DAILY_PAGE_VIEWS_SQL = f"""{_VALID}
SELECT day, code, title, CAST(sum(hits) AS BIGINT) AS total, CAST(count(DISTINCT hour) AS INTEGER) AS hours FROM valid GROUP BY day, code, title"""

TRENDING_PAGES_SQL = f"""{_VALID},
daily AS (SELECT day, code, title, CAST(sum(hits) AS BIGINT) AS total FROM valid GROUP BY ALL),
compared AS (SELECT d.day, d.code, d.title, d.total, coalesce(sum(b.total), 0) AS week
             FROM daily d LEFT JOIN daily b ON b.code = d.code AND b.title = d.title AND b.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY 7 * total - week DESC, code, title) AS INTEGER) AS rank
           FROM compared WHERE 7 * total > week AND day >= (SELECT min(day) + 7 FROM daily))
SELECT day, rank, code, title, total, week / 7 AS usual FROM ranked WHERE rank <= 20"""
