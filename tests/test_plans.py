"""Plan shape: built-in expressions only, no products, pushed-down scans,
and edges that stay where they are laid out between PageRank steps."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from weftgraph.operators.components import _large_star, _small_star
from weftgraph.operators.ordering import dense_number
from weftgraph.operators.property_graph import PropertyGraph
from weftgraph.plans import knowledge, links, social, topics, viewcounts

QUERIES = [
    topics.topic_cosine,
    topics.topic_bhattacharyya,
    topics.topic_successor_bhattacharyya,
    topics.topic_shared_terms,
    viewcounts.sum_by_key,
    knowledge.triples_pattern_match,
    social.graph_neighbor_mean,
    links.graph_adjacency,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_product(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_matched_topics_move_as_one_number(spark, sf0001):
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan_text(topics.topic_adjacent_periods(spark, sf0001)))
    assert any(k.startswith("pair#") for k in keys)
    assert not any("period2" in k for k in keys)
    # Where all pairs are wanted, they are summed by that number in the task that matches them.
    text = plan_text(topics.topic_cosine(spark, sf0001))
    assert re.search(r"keys=\[block#\w+, pair#\w+\]", text)
    assert len(re.findall(r"(?<!Broadcast)Exchange ", text)) == 1
    assert not re.search(r"hashpartitioning\([^)]*(?:pair|period2)", text)


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    text = plan_text(knowledge.triples_subject_lookup(spark, sf0001))
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(p,<hasCapital>)" in pushed and "EqualTo(o,<Velmora>)" in pushed
    listed = plan_text(topics.topic_list(spark, sf0001))
    assert "ReadSchema: struct<period:string,topic_id:bigint>" in listed


def test_pagerank_step_leaves_edges_in_place(spark, sf0001):
    graph = links.LinkGraph(links.link_table(spark, sf0001))
    step = graph.forward.send(graph.initial_ranks(), "id", "score", shared=True)
    step.collect()
    text = step._jdf.queryExecution().executedPlan().toString()
    # The laid-out edges are read from the cache with no exchange above them.
    edge_side = text.split("ShuffledHashJoin")[1]
    assert "InMemoryTableScan" in edge_side
    assert "BroadcastExchange HashedRelationBroadcastMode(List(input[0, string, false], input[1, int" not in text


def test_dense_number_is_gapless_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).selectExpr("id * 7919 % 5000 AS k")
    numbered = dense_number(df, ["k"], "n").collect()
    assert sorted(r.n for r in numbered) == list(range(5000))
    assert all(r.n == r.k for r in numbered)


@pytest.fixture
def small_skew_limits(spark):
    """Settings under which a few kilobytes count as a skewed partition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_edges_of_a_hot_vertex_are_split_over_tasks(spark, small_skew_limits):
    # The hashes keep the shuffled rows from compressing to almost nothing.
    edges = spark.range(40_000, numPartitions=8).selectExpr(
        "id % 997 + 10 AS src", "if(id % 2 = 0, 7, id % 991) AS dst", "xxhash64(id) AS note"
    )
    vertices = spark.range(2000).groupBy("id").agg(F.max(F.col("id") % 90).alias("age"))
    stars = edges.selectExpr("src + 1000 AS hi", "dst AS lo").unionByName(spark.range(1, 900).selectExpr("id AS hi", "id - 1 AS lo"))
    below = edges.selectExpr("if(dst = 7, 99999, dst + 50000) AS hi", "pmod(note, 50000) AS lo")
    for joined in (PropertyGraph(vertices, edges).triplets(), _large_star(stars), _small_star(below)):
        joined.collect()
        assert "skew=true" in plan_text(joined)
