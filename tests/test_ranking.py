"""PageRank and HITS on small hand-worked graphs.

Expected values were worked out by hand from the update rules in
``weftgraph.operators.ranking`` and are compared to 6 places.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from weftgraph.operators.propagate import EdgeSpread
from weftgraph.plans import links as plans
from weftgraph.operators.ranking import LinkGraph, adjacency, rank_correlation, score_delta, vertex_count
from weftgraph.plans.links import ranked
from weftgraph.session import cut_lineage
from weftgraph.sources.loaders import load_links

MAIN = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "e"), ("d", "c")]


def graph(spark, pairs, shard_rows):
    raw = spark.createDataFrame(pairs, "src string, dst string")
    return LinkGraph(load_links(raw).rows, shard_rows=shard_rows)


def scores(df, col="score"):
    return {r["id"]: round(r[col], 6) for r in df.collect() if r[col] is not None}


# A shard size of 1 splits every sender with two or more links, so both
# layouts of the edges are exercised.
SHARDS = [1_000_000, 1]


@pytest.mark.parametrize("shard_rows", SHARDS)
def test_pagerank_fixed_updates(spark, shard_rows):
    g = graph(spark, MAIN, shard_rows)
    assert scores(g.pagerank(1)) == {"a": 0.575, "b": 0.575, "c": 2.275, "e": 0.575}
    assert scores(g.pagerank(4)) == {"a": 0.557954, "b": 0.373264, "c": 0.904236, "e": 0.557954}
    assert scores(g.pagerank(9)) == {"a": 0.418231, "b": 0.333233, "c": 0.623335, "e": 0.418231}


@pytest.mark.parametrize("shard_rows", SHARDS)
def test_pagerank_delta_and_resume(spark, shard_rows):
    g = graph(spark, MAIN, shard_rows)
    four = g.pagerank(4)
    nine = g.pagerank(5, initial=four)
    assert scores(nine) == scores(g.pagerank(9))
    assert scores(score_delta(four, nine), "delta") == {
        "a": 0.139722,
        "b": 0.040031,
        "c": 0.2809,
        "e": 0.139722,
    }


def test_pagerank_drops_vertices_without_contributions(spark):
    g = graph(spark, [("a", "b"), ("b", "c")], 1_000_000)
    assert scores(g.pagerank(1)) == {"b": 1.0, "c": 1.0}
    assert scores(g.pagerank(2)) == {"c": 1.0}
    assert scores(g.pagerank(3)) == {}


def test_pagerank_keep_all_keeps_every_vertex(spark):
    g = graph(spark, [("a", "b"), ("b", "c")], 1_000_000)
    assert scores(g.pagerank(1, keep_all=True)) == {"a": 0.15, "b": 1.0, "c": 1.0}
    assert scores(g.pagerank(2, keep_all=True)) == {"a": 0.15, "b": 0.2775, "c": 1.0}


def test_converging_pagerank_stops_on_total_rank(spark):
    g = graph(spark, [("a", "b"), ("b", "a"), ("b", "c"), ("c", "b")], 1_000_000)
    ranks, updates = g.pagerank_until(criterion="total")
    assert updates == 1
    assert scores(ranks) == {"a": 0.575, "b": 1.85, "c": 0.575}


def test_converging_pagerank_l1_reaches_fixed_point(spark):
    g = graph(spark, [("a", "b"), ("b", "a"), ("b", "c"), ("c", "b")], 1_000_000)
    ranks, updates = g.pagerank_until(tolerance=1e-9, criterion="l1")
    assert updates > 1
    got = scores(ranks)
    assert got["a"] == pytest.approx(0.770270, abs=1e-5)
    assert got["b"] == pytest.approx(1.459459, abs=1e-5)


@pytest.mark.parametrize("shard_rows", SHARDS)
def test_hits_sqrt_rescaling(spark, shard_rows):
    g = graph(spark, MAIN, shard_rows)
    one = g.hits(1).collect()
    hub = {r.id: r.hub and round(r.hub, 6) for r in one}
    auth = {r.id: r.authority and round(r.authority, 6) for r in one}
    assert auth == {"a": 0.288675, "b": 0.288675, "c": 0.5, "d": None, "e": 0.288675}
    assert hub == {"a": 0.73615, "b": 0.586142, "c": 0.62985, "d": 0.586142, "e": None}
    ten = g.hits(10).collect()
    assert {r.id: r.authority and round(r.authority, 6) for r in ten} == {
        "a": 0.381506,
        "b": 0.416531,
        "c": 0.667684,
        "d": None,
        "e": 0.381506,
    }
    assert {r.id: r.hub and round(r.hub, 6) for r in ten} == {
        "a": 0.639722,
        "b": 0.502017,
        "c": 0.53666,
        "d": 0.502017,
        "e": None,
    }


def test_hits_l2_is_textbook(spark):
    one = graph(spark, MAIN, 1_000_000).hits(1, norm="l2").collect()
    assert {r.id: r.authority and round(r.authority, 6) for r in one} == {
        "a": 0.288675,
        "b": 0.288675,
        "c": 0.866025,
        "d": None,
        "e": 0.288675,
    }
    assert {r.id: r.hub and round(r.hub, 6) for r in one} == {
        "a": 0.648886,
        "b": 0.486664,
        "c": 0.324443,
        "d": 0.486664,
        "e": None,
    }


def test_top_by_score_and_by_id(spark):
    g = graph(spark, MAIN, 1_000_000)
    nine = g.pagerank(9)
    assert ranked(nine, 1).first()["id"] == "c"
    assert nine.orderBy(F.col("id").desc()).first()["id"] == "e"


def test_ids_compare_as_text(spark):
    g = graph(spark, [("999", "1500"), ("1500", "999")], 1_000_000)
    top = g.pagerank(1).orderBy(F.col("id").desc()).first()["id"]
    assert top == "999"


def test_structure(spark):
    links = load_links(
        spark.createDataFrame(MAIN + [("", "x"), ("y", "")], "src string, dst string")
    ).rows
    assert vertex_count(links).first()["n"] == 5
    adj = {r.id: (r.neighbors, r.degree) for r in adjacency(links).collect()}
    assert adj["a"] == (["b", "c"], 2)
    rev = {r.id: (r.neighbors, r.degree) for r in adjacency(links, reverse=True).collect()}
    assert rev["c"] == (["a", "b", "d"], 3)


def test_hot_sender_is_spread_over_partitions(spark):
    # One sender holds 300 of the 400 edges.
    pairs = [("hot", f"t{i}") for i in range(300)] + [(f"s{i}", f"t{i}") for i in range(100)]
    links = spark.createDataFrame(pairs, "src string, dst string")
    spread = EdgeSpread.build(links, "src", "dst", shard_rows=40, partitions=8)
    sizes = [
        r["n"]
        for r in spread.edges.groupBy(F.spark_partition_id().alias("p")).count().withColumnRenamed("count", "n").collect()
    ]
    assert sum(sizes) == 400
    assert max(sizes) < 150
    ranks = spark.createDataFrame([(s, 1.0) for s in {p[0] for p in pairs}], "id string, x double")
    got = {r.id: r.total for r in spread.send(ranks).collect()}
    assert len(got) == 300 and all(v == 2.0 for k, v in got.items() if k in {"t0", "t99"})


@pytest.mark.parametrize("shard_rows", SHARDS)
def test_a_step_moves_values_and_not_edges(spark, shard_rows):
    g = graph(spark, MAIN, shard_rows)
    step = g.forward.send(cut_lineage(g.initial_ranks()), "id", "score")
    plan = step._jdf.queryExecution().executedPlan().toString()
    joined = plan[plan.index("ShuffledHashJoin") : plan.index("InMemoryTableScan")]
    assert joined.count(" Exchange hashpartitioning(") == 1


def test_a_changed_table_is_ranked_anew_and_nothing_stays_cached(spark):
    def ranks(pairs, folder):
        spark.createDataFrame(pairs, "src string, dst string").write.mode("overwrite").parquet(f"{folder}/links.parquet")
        spark.catalog.refreshByPath(folder)
        return {r.id: round(r.score, 6) for r in plans.pagerank_4(spark, folder).collect()}

    folder = tempfile.mkdtemp(prefix="changing-links-")
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert set(ranks([("a", "b"), ("b", "a")], folder)) == {"a", "b"}
    assert set(ranks([("x", "y"), ("y", "x")], folder)) == {"x", "y"}
    plans.hits_scores(spark, folder)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached


def test_rank_correlation_shares_positions_of_equal_scores(spark):
    def scores(*values):
        return spark.createDataFrame(list(zip("abcd", values)), "id string, score double")

    def correlation(first, second):
        return tuple(rank_correlation(first, second).first())

    up = scores(1.0, 2.0, 3.0, 4.0)
    assert correlation(up, scores(5.0, 6.0, 7.0, 9.0)) == (4, 1.0)
    assert correlation(up, scores(4.0, 3.0, 2.0, 1.0)) == (4, -1.0)
    # Positions 0, 1, 2, 3 against 0, 1.5, 1.5, 3: 4.5 / sqrt(5 * 4.5).
    pages, value = correlation(up, scores(1.0, 2.0, 2.0, 3.0))
    assert pages == 4 and abs(value - 0.9486832980505138) < 1e-12
    assert correlation(up, scores(1.0, 1.0, 1.0, 1.0)) == (4, None)
    assert correlation(up, scores()) == (0, None)


def test_numbered_graph_sends_numbers_and_gives_the_same_scores(spark):
    links = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("long name", "c"), ("b", "b")], "src string, dst string")
    graph = LinkGraph(links)
    assert dict(graph.numbered.forward.edges.dtypes)["receiver"] == "bigint"
    for run in (lambda g: g.hits(3), lambda g: g.pagerank(3), lambda g: g.pagerank_until()[0]):
        plain, numbered = ({r[0]: [x and round(x, 12) for x in r[1:]] for r in df.collect()} for df in (run(graph), graph.named(run(graph.numbered))))
        assert plain == numbered
    graph.release()
