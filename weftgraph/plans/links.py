"""Link-graph jobs: adjacency, PageRank variants, HITS and their reports.

Each query function takes ``(spark, data_dir)`` and reads the ``links``
table: comma-separated ``src,dst`` page ids kept as exact text.  Links with
an empty end are set aside and repeated links count once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.functions.numeric import order_key
from weftgraph.operators import ranking
from weftgraph.operators.ordering import top_k
from weftgraph.operators.ranking import LinkGraph
from weftgraph.operators.strong_components import bow_tie
from weftgraph.session import scratch_path, written
from weftgraph.sources.loaders import load_links as _load_links
from weftgraph.sources.tables import read_table

T = TypeVar("T")


def link_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct, non-empty links of ``data_dir``."""
    return _load_links(read_table(spark, data_dir, "links")).rows


def _analysed(spark: SparkSession, data_dir: str, use: Callable[[LinkGraph], T]) -> T:
    return ranking.analysed(link_table(spark, data_dir), use)


def load_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct directed links, written for reuse; lines with an empty end are set aside."""
    return _load_links(read_table(spark, data_dir, "links")).save(out_dir, "links").rows


def graph_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted out-neighbours and out-degree of every page with out-links."""
    return ranking.adjacency(link_table(spark, data_dir))


def graph_reverse_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted in-neighbours and in-degree of every page with in-links."""
    return ranking.adjacency(link_table(spark, data_dir), reverse=True)


def graph_adjacency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-neighbours as one row each, with the page's out-degree; fits pages with any number of links."""
    return ranking.adjacency_pairs(link_table(spark, data_dir))


def bow_tie_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Each page's component and place around the core, and the number of pages in each part.

    Both are written to ``out_dir`` or a fresh folder.
    """
    out_dir = out_dir or scratch_path(spark, "link-bow-tie")
    pages = written(bow_tie(link_table(spark, data_dir)), out_dir, "pages")
    return pages, written(pages.groupBy("part").agg(F.count(F.lit(1)).alias("pages")), out_dir, "parts")


def link_bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link graph's shape: its strongly connected core, what leads into it, what it leads to, and the rest."""
    return bow_tie_report(spark, data_dir)[0]


def graph_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct pages at either end of a link."""
    return ranking.vertex_count(link_table(spark, data_dir))


def pagerank_4(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank after exactly 4 updates."""
    return _analysed(spark, data_dir, lambda graph: graph.pagerank(4))


def pagerank_9(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank after exactly 9 updates."""
    return _analysed(spark, data_dir, lambda graph: graph.pagerank(9))


def ranked(scores: DataFrame, k: int, score_col: str = "score") -> DataFrame:
    """Top ``k`` by score (rounded to 9 places), ties to the smaller id."""
    top = top_k(scores, k, [order_key(score_col).desc(), F.col("id").asc()])
    return top.select("rank", "id", score_col)


def pagerank_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best pages after 9 updates: ``rank, id, score``."""
    return ranked(_analysed(spark, data_dir, lambda graph: graph.pagerank(9)), 10)


def pagerank_top_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 greatest ids as text with their rank after 4 updates."""
    scores = _analysed(spark, data_dir, lambda graph: graph.pagerank(4))
    return top_k(scores, 10, [F.col("id").desc()], rank_col=None).select("id", "score")


def _four_and_nine(graph: LinkGraph) -> tuple[DataFrame, DataFrame]:
    four = graph.pagerank(4)
    return four, graph.pagerank(5, initial=four)


def pagerank_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute change of rank between 4 and 9 updates, on pages in both."""
    return ranking.score_delta(*_analysed(spark, data_dir, _four_and_nine))


def _with_updates(ranks: DataFrame, updates: int) -> DataFrame:
    return ranks.select("id", "score", F.lit(updates).cast("int").alias("updates"))


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank until the total rank settles, with the update count."""
    ranks, done = _analysed(spark, data_dir, lambda graph: graph.pagerank_until(criterion="total"))
    return _with_updates(ranks, done)


def pagerank_converged_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best pages once the total rank has settled, with the update count."""
    ranks, done = _analysed(spark, data_dir, lambda graph: graph.pagerank_until(criterion="total"))
    return ranked(ranks, 5).withColumn("updates", F.lit(done).cast("int"))


def link_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike the order of pages is after 4 and after 9 updates."""
    return ranking.rank_correlation(*_analysed(spark, data_dir, _four_and_nine))


def pagerank_l1_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank until the summed per-page change settles."""
    ranks, done = _analysed(spark, data_dir, lambda graph: graph.pagerank_until(criterion="l1"))
    return _with_updates(ranks, done)


def pagerank_keep_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """9 updates in which every page keeps a rank (0.15 without in-links)."""
    return _analysed(spark, data_dir, lambda graph: graph.pagerank(9, keep_all=True))


def save_ranks(ranks: DataFrame, path: str) -> None:
    """Write a rank table, so that a later run can resume from it."""
    ranks.select("id", "score").write.mode("errorifexists").parquet(path)


def resume_pagerank(
    spark: SparkSession, links: DataFrame, ranks_path: str, updates: int
) -> DataFrame:
    """Continue PageRank for ``updates`` more updates from saved ranks."""
    saved = spark.read.schema("id string, score double").parquet(ranks_path)
    return ranking.analysed(links, lambda graph: graph.pagerank(updates, initial=saved))


def pagerank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """4 updates saved as a table, then 5 more from that table alone."""
    path = scratch_path(spark, "pagerank-ranks")
    save_ranks(_analysed(spark, data_dir, lambda graph: graph.pagerank(4)), path)
    return resume_pagerank(spark, link_table(spark, data_dir), path, 5)


def _hits(spark: SparkSession, data_dir: str, norm: str = "sqrt") -> DataFrame:
    return _analysed(spark, data_dir, lambda graph: graph.named(graph.numbered.hits(10, norm)))


def hits_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """HITS after 10 rounds with square-root rescaling."""
    return _hits(spark, data_dir)


def hits_scores_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Textbook HITS after 10 rounds (Euclidean normalisation)."""
    return _hits(spark, data_dir, "l2")


def hits_top_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best hubs: ``rank, id, hub``."""
    scores = _hits(spark, data_dir).where(F.col("hub").isNotNull())
    return ranked(scores, 5, "hub")


def hits_top_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best authorities: ``rank, id, authority``."""
    scores = _hits(spark, data_dir).where(F.col("authority").isNotNull())
    return ranked(scores, 5, "authority")


@dataclass
class LinkReport:
    table: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
    converged_updates: int = 0


def rank_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> LinkReport:
    """PageRank after 4 and 9 updates, their difference, converging PageRank
    and HITS, one row per page, plus top-10 and top-5 reports.

    The converging run starts from the same ranks as the fixed runs, so its
    updates 4 and 9 are reused as pr4 and pr9; only if it stops earlier are
    the missing updates run on from its last ranks.  The per-page table and
    the reports are written to ``out_dir`` or a fresh folder.
    """
    out_dir = out_dir or scratch_path(spark, "link-report")
    return _analysed(spark, data_dir, lambda graph: _rank_report(spark, graph, out_dir))


def _rank_report(spark: SparkSession, named: LinkGraph, out_dir: str) -> LinkReport:
    graph = named.numbered
    seen: dict[int, DataFrame] = {}
    conv, done = graph.pagerank_until(snapshots=seen)
    last = max(seen) if seen else 0
    ranks = seen[last] if seen else graph.initial_ranks()
    while last < 9:
        ranks = graph.update(ranks)
        last += 1
        seen[last] = ranks
    pr4, pr9 = seen[4], seen[9]
    table = (
        graph.hits(10).join(pr4.withColumnRenamed("score", "pr4"), "id", "left")
        .join(pr9.withColumnRenamed("score", "pr9"), "id", "left")
        .join(conv.withColumnRenamed("score", "pr_conv"), "id", "left")
        .select(
            "id",
            "pr4",
            "pr9",
            F.abs(F.col("pr4") - F.col("pr9")).alias("delta"),
            "pr_conv",
            "hub",
            "authority",
        )
    )
    table = written(named.named(table), out_dir, "page_ranks")

    def best(k: int, column: str, name: str) -> DataFrame:
        return ranked(table.where(F.col(column).isNotNull()).select("id", F.col(column).alias(name)), k, name)

    reports = {
        "top_pr4": best(10, "pr4", "score"),
        "top_pr9": best(10, "pr9", "score"),
        "top_delta": best(10, "delta", "delta"),
        "top_hubs": best(5, "hub", "hub"),
        "top_authorities": best(5, "authority", "authority"),
        "converged_updates": spark.range(1).select(F.lit(done).cast("int").alias("updates")),
    }
    return LinkReport(table, {name: written(df, out_dir, name) for name, df in reports.items()}, done)


def link_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: pr4, pr9, delta, converged rank, hub and authority."""
    return rank_report(spark, data_dir).table


# ---------------------------------------------------------------- reference SQL
# The same results in plain SQL over a table named links, with every update
# or round unrolled into its own CTE.

_LINK_CTES = """lc AS (SELECT DISTINCT src, dst FROM links WHERE src <> '' AND dst <> ''),
deg AS (SELECT src, count(*) AS d FROM lc GROUP BY src),
e AS (SELECT lc.src, lc.dst, CAST(1.0 AS DOUBLE) / deg.d AS w FROM lc JOIN deg USING (src)),
v AS (SELECT src AS id FROM lc UNION SELECT dst FROM lc)"""

# Updates unrolled for the converging runs; enough for every table at hand.
_UNROLLED_UPDATES = 40


def _rank_ctes(updates: int, keep_all: bool = False) -> str:
    start = "SELECT id FROM v" if keep_all else "SELECT DISTINCT src AS id FROM lc"
    ctes = [f"r0 AS (SELECT id, CAST(1.0 AS DOUBLE) AS score FROM ({start}) AS s)"]
    for k in range(1, updates + 1):
        sums = (
            f"SELECT e.dst AS id, sum(r.score * e.w) AS t FROM r{k - 1} AS r "
            "JOIN e ON r.id = e.src GROUP BY e.dst"
        )
        if keep_all:
            ctes.append(
                f"r{k} AS (SELECT v.id, 0.15 + 0.85 * coalesce(s.t, 0.0) AS score "
                f"FROM v LEFT JOIN ({sums}) AS s ON s.id = v.id)"
            )
        else:
            ctes.append(f"r{k} AS (SELECT id, 0.15 + 0.85 * t AS score FROM ({sums}) AS s)")
    return ",\n".join(ctes)


def _pagerank_sql(updates: int, keep_all: bool = False, links_ctes: str = _LINK_CTES) -> str:
    return f"WITH {links_ctes},\n{_rank_ctes(updates, keep_all)}\nSELECT id, score FROM r{updates}"


def _converged_sql(criterion: str, links_ctes: str = _LINK_CTES) -> str:
    n = _UNROLLED_UPDATES
    if criterion == "total":
        totals = ["SELECT 0 AS k, CAST(count(*) AS DOUBLE) AS s FROM r0"] + [
            f"SELECT {k}, coalesce(sum(score), 0.0) FROM r{k}" for k in range(1, n + 1)
        ]
        stop = (
            "stop AS (SELECT min(b.k) AS k FROM tot AS a JOIN tot AS b ON b.k = a.k + 1, nv "
            "WHERE abs(b.s - a.s) <= 0.001 * nv.n)"
        )
    else:
        totals = [
            f"SELECT {k} AS k, coalesce(sum(abs(coalesce(b.score, 0.0) - coalesce(a.score, 0.0))), 0.0) AS s "
            f"FROM r{k - 1} AS a FULL OUTER JOIN r{k} AS b ON a.id = b.id"
            for k in range(1, n + 1)
        ]
        stop = "stop AS (SELECT min(k) AS k FROM tot, nv WHERE tot.s <= 0.001 * nv.n)"
    all_ranks = " UNION ALL ".join(f"SELECT {k} AS k, id, score FROM r{k}" for k in range(1, n + 1))
    return (
        f"WITH {links_ctes},\n{_rank_ctes(n)},\n"
        f"nv AS (SELECT count(*) AS n FROM v),\n"
        f"tot AS ({' UNION ALL '.join(totals)}),\n{stop},\n"
        f"ranks AS ({all_ranks})\n"
        "SELECT id, score, CAST(ranks.k AS INTEGER) AS updates FROM ranks JOIN stop ON ranks.k = stop.k"
    )


def _hits_ctes(rounds: int, norm: str) -> str:
    def rescale(name: str) -> str:
        if norm == "sqrt":
            x = f"sqrt(x / (SELECT sum(x * x) FROM {name}_raw))"
        else:
            x = f"x / sqrt((SELECT sum(x * x) FROM {name}_raw))"
        return f"{name} AS (SELECT id, {x} AS x FROM {name}_raw)"

    ctes = ["h0 AS (SELECT DISTINCT src AS id, CAST(1.0 AS DOUBLE) AS x FROM lc)"]
    for k in range(1, rounds + 1):
        ctes.append(
            f"a{k}_raw AS (SELECT lc.dst AS id, sum(h.x) AS x FROM h{k - 1} AS h "
            "JOIN lc ON h.id = lc.src GROUP BY lc.dst)"
        )
        ctes.append(rescale(f"a{k}"))
        ctes.append(
            f"h{k}_raw AS (SELECT lc.src AS id, sum(a.x) AS x FROM a{k} AS a "
            "JOIN lc ON a.id = lc.dst GROUP BY lc.src)"
        )
        ctes.append(rescale(f"h{k}"))
    return ",\n".join(ctes)


def _hits_sql(rounds: int = 10, norm: str = "sqrt") -> str:
    return (
        f"WITH {_LINK_CTES},\n{_hits_ctes(rounds, norm)}\n"
        f"SELECT v.id, h.x AS hub, a.x AS authority FROM v "
        f"LEFT JOIN h{rounds} AS h ON h.id = v.id LEFT JOIN a{rounds} AS a ON a.id = v.id"
    )


def _top_sql(inner: str, k: int, col: str) -> str:
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY round({col}, 9) DESC, id) AS INTEGER) AS rank, "
        f"id, {col} FROM ({inner}) AS t WHERE {col} IS NOT NULL "
        f"ORDER BY round({col}, 9) DESC, id LIMIT {k}"
    )


DISTINCT_LINKS_SQL = "SELECT DISTINCT src, dst FROM links WHERE src <> '' AND dst <> ''"

OUT_ADJACENCY_SQL = f"""WITH {_LINK_CTES}
SELECT src AS id, list_sort(list(DISTINCT dst)) AS neighbors, CAST(count(DISTINCT dst) AS INTEGER) AS degree
FROM lc GROUP BY src"""

ADJACENCY_PAIRS_SQL = f"""WITH {_LINK_CTES},
pairs AS (SELECT DISTINCT src AS id, dst AS neighbor FROM lc)
SELECT id, neighbor, CAST(count(*) OVER (PARTITION BY id) AS INTEGER) AS degree FROM pairs"""

IN_ADJACENCY_SQL = f"""WITH {_LINK_CTES}
SELECT dst AS id, list_sort(list(DISTINCT src)) AS neighbors, CAST(count(DISTINCT src) AS INTEGER) AS degree
FROM lc GROUP BY dst"""

VERTEX_COUNT_SQL = f"WITH {_LINK_CTES}\nSELECT count(*) AS n FROM v"

PAGERANK_4_SQL = _pagerank_sql(4)
PAGERANK_9_SQL = _pagerank_sql(9)
PAGERANK_KEEP_ALL_9_SQL = _pagerank_sql(9, keep_all=True)
PAGERANK_TOP10_SQL = _top_sql(PAGERANK_9_SQL, 10, "score")
PAGERANK_TOP_BY_ID_SQL = f"SELECT id, score FROM ({PAGERANK_4_SQL}) AS t ORDER BY id DESC LIMIT 10"
PAGERANK_DELTA_SQL = f"""WITH {_LINK_CTES},
{_rank_ctes(9)}
SELECT r4.id, abs(r4.score - r9.score) AS delta FROM r4 JOIN r9 ON r4.id = r9.id"""
PAGERANK_TOTAL_CONVERGED_SQL = _converged_sql("total")
PAGERANK_L1_CONVERGED_SQL = _converged_sql("l1")

HITS_SQRT_SQL = _hits_sql(10, "sqrt")
HITS_L2_SQL = _hits_sql(10, "l2")
HITS_TOP_HUBS_SQL = _top_sql(HITS_SQRT_SQL, 5, "hub")
HITS_TOP_AUTHORITIES_SQL = _top_sql(HITS_SQRT_SQL, 5, "authority")

LINK_RANK_REPORT_SQL = f"""WITH pr AS ({PAGERANK_DELTA_SQL.replace("SELECT r4.id, abs(r4.score - r9.score) AS delta FROM r4 JOIN r9 ON r4.id = r9.id", "SELECT v.id, r4.score AS pr4, r9.score AS pr9 FROM v LEFT JOIN r4 ON r4.id = v.id LEFT JOIN r9 ON r9.id = v.id")}),
conv AS ({PAGERANK_TOTAL_CONVERGED_SQL}),
hits AS ({HITS_SQRT_SQL})
SELECT pr.id, pr4, pr9, abs(pr4 - pr9) AS delta, conv.score AS pr_conv, hub, authority
FROM pr LEFT JOIN conv ON conv.id = pr.id LEFT JOIN hits ON hits.id = pr.id"""

PAGERANK_CONVERGED_TOP5_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, id) AS INTEGER) AS rank,
       id, score, updates
FROM ({PAGERANK_TOTAL_CONVERGED_SQL}) AS t ORDER BY rank LIMIT 5"""

RANK_ORDER_CORRELATION_SQL = f"""WITH shared AS (
  SELECT round(four.score, 9) AS a, round(nine.score, 9) AS b
  FROM ({PAGERANK_4_SQL}) AS four JOIN ({PAGERANK_9_SQL}) AS nine ON four.id = nine.id),
placed AS (
  SELECT rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2.0 AS x,
         rank() OVER (ORDER BY b) + (count(*) OVER (PARTITION BY b) - 1) / 2.0 AS y
  FROM shared)
SELECT count(*) AS pages, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM placed"""
