"""Property graph, keyed rollups and triple patterns on tiny inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from weftgraph.operators import rollups, triples
from weftgraph.operators.property_graph import PropertyGraph
from weftgraph.plans.social import members_older_than
from weftgraph.sources.loaders import load_members


@pytest.fixture(scope="module")
def people_graph(spark):
    people = spark.createDataFrame(
        [(1, "Orrin", "A", 20), (2, "Bob", "B", 31), (3, "Cleo", "C", 40), (4, "Orrin", "D", 25), (5, "Eve", "E", 50)],
        "id bigint, first_name string, last_name string, age int",
    )
    ties = spark.createDataFrame(
        [(1, 2, "friend", 5), (1, 2, "friend", 5), (2, 1, "friend", 3), (3, 1, "family", 1), (1, 4, "friend", 2), (2, 3, "colleague", 7)],
        "src bigint, dst bigint, kind string, strength int",
    )
    return PropertyGraph(load_members(people).rows, ties.distinct())


def test_property_graph(people_graph):
    g = people_graph
    assert g.triplets().count() == 5
    assert g.find_vertices(F.col("first_name") == "Orrin").first()["id"] == 1
    assert g.incident_count("first_name", "Orrin").first()["n"] == 4
    names = sorted(r.first_name for r in g.neighbors("first_name", "Orrin", "first_name", F.col("kind") == "friend").collect())
    assert names == ["Bob", "Bob", "Orrin"]
    mean = {r.id: r.mean_age for r in g.neighbor_mean("age").collect()}
    assert mean == {1: 31.0, 2: 26.0, 3: 25.0, 4: 20.0}
    exact = {r.id: round(r.mean_age, 6) for r in g.neighbor_mean("age", exact=True).collect()}
    assert exact == {1: 31.75, 2: 26.666667, 3: 25.5, 4: 20.0}


def test_unknown_endpoint_has_null_attributes(spark):
    people = spark.createDataFrame([(1, "A", "a", 10)], "id bigint, first_name string, last_name string, age int")
    ties = spark.createDataFrame([(1, 99, "friend", 1)], "src bigint, dst bigint, kind string, strength int")
    g = PropertyGraph(people, ties)
    row = g.triplets().first()
    assert row.dst_first_name is None and row.src_first_name == "A"
    assert g.neighbor_mean("age").count() == 0


def test_sql_view_filter(spark):
    pupils = spark.createDataFrame([(1, "Mira", 12), (2, "Tove", 34), (3, "Ansel", 19)], "id bigint, first_name string, age int")
    got = sorted(r.first_name for r in members_older_than(spark, pupils, 18, view="pupils").collect())
    assert got == ["Ansel", "Tove"]


def test_rollups(spark):
    df = spark.createDataFrame(
        [("en", 10), ("en.b", 2), ("en.b", 3), ("fr.m.d", 7), ("fr", 1)], "code string, hits int"
    )
    by_key = {r.code: r.total for r in rollups.sum_by_key(df, "code", "hits").collect()}
    assert by_key == {"en": 10, "en.b": 5, "fr.m.d": 7, "fr": 1}
    by_prefix = {r.prefix: r.total for r in rollups.sum_by_prefix(df, "code", "hits").collect()}
    assert by_prefix == {"en": 15, "fr": 8}
    shares = {r.code: round(r.share, 6) for r in rollups.share_of_prefix(df, "code", "hits").collect()}
    assert shares["en"] == round(10 / 15, 6) and shares["fr"] == 0.125


TRIPLES = [
    ("<Region1>", "<hasCapital>", "<Ostrel>"),
    ("<Ann>", "<livesIn>", "<Marn>"),
    ("<Ann>", "<isLeaderOf>", "<Org1>"),
    ("<Ann>", "<isLeaderOf>", "<Org2>"),
    ("<Bo>", "<livesIn>", "<Marn>"),
    ("<Cy>", "<playsFor>", "<Club1>"),
    ("<Cy>", "<playsFor>", "<Club1>"),
    ("<Di>", "<playsFor>", "<Club2>"),
    ("<Club1>", "<isLocatedIn>", "<Veldland>"),
    ("<Ed>", "<livesIn>", None),
]


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(TRIPLES, "s string, p string, o string")


def test_triple_patterns(facts):
    assert [r.x for r in triples.match(facts, [("?x", "<hasCapital>", "<Ostrel>")]).collect()] == ["<Region1>"]
    assert triples.match(facts, [("<Ann>", "?p", "?o")]).count() == 3
    star = triples.match(facts, [("?x", "<livesIn>", "<Marn>"), ("?x", "<isLeaderOf>", "?z")])
    assert sorted(tuple(r) for r in star.collect()) == [("<Ann>", "<Org1>"), ("<Ann>", "<Org2>")]
    chain = triples.match(facts, [("?x", "<playsFor>", "?y"), ("?y", "<isLocatedIn>", "<Veldland>")], ["y", "x"])
    assert [tuple(r) for r in chain.collect()] == [("<Club1>", "<Cy>")] * 2


def test_pattern_order_does_not_matter(facts):
    a = [("?x", "<livesIn>", "?c"), ("?x", "<isLeaderOf>", "?z")]
    b = list(reversed(a))
    got_a = sorted(tuple(r) for r in triples.match(facts, a, ["x", "c", "z"]).collect())
    got_b = sorted(tuple(r) for r in triples.match(facts, b, ["x", "c", "z"]).collect())
    assert got_a == got_b and len(got_a) == 2


def test_repeated_variable_in_one_pattern(spark):
    df = spark.createDataFrame([("<a>", "<knows>", "<a>"), ("<a>", "<knows>", "<b>")], "s string, p string, o string")
    assert triples.match(df, [("?x", "<knows>", "?x")]).count() == 1


def test_disconnected_patterns_are_refused(facts):
    with pytest.raises(ValueError):
        triples.match(facts, [("?x", "<livesIn>", "<Marn>"), ("?y", "<playsFor>", "?z")])
