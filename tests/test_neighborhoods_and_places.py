"""Clustering, shared friends, places within places and people, on small made-up graphs."""

from __future__ import annotations

import itertools
import random

from weftgraph.operators import neighborhoods, reachability
from weftgraph.plans import people


def made_up_pairs() -> list[tuple[int, int]]:
    """A hub that knows everyone, and chance acquaintances."""
    chosen = random.Random(5)
    return sorted({(0, k) for k in range(1, 120)} | {tuple(sorted(chosen.sample(range(1, 120), 2))) for _ in range(400)})


def around(pairs: list[tuple[int, int]]) -> dict[int, set[int]]:
    found = {}
    for a, b in pairs:
        found.setdefault(a, set()).add(b)
        found.setdefault(b, set()).add(a)
    return found


def test_neighbor_pairs_ignore_direction_repeats_and_strangers(spark):
    ties = spark.createDataFrame([(1, 2), (2, 1), (1, 2), (3, 3), (1, 9), (None, 1), (3, 2)], "src long, dst long")
    members = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "id long")
    assert sorted(map(tuple, neighborhoods.neighbor_pairs(ties, members).collect())) == [(1, 2), (2, 3)]


def test_clustering_equals_a_plain_count(spark):
    pairs = made_up_pairs()
    near = around(pairs)
    expected = {}
    for v, others in near.items():
        triangles = sum(b in near[a] for a, b in itertools.combinations(others, 2))
        possible = len(others) * (len(others) - 1) / 2
        expected[v] = (len(others), triangles, triangles / possible if possible else None)
    got = neighborhoods.clustering(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.id: (r.neighbors, r.triangles, r.clustering) for r in got} == expected
    assert neighborhoods.clustering(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_shared_neighbor_counts_in_blocks_too(spark):
    pairs = made_up_pairs()
    near = around(pairs)
    expected = {(a, b, len(near[a] & near[b])) for a, b in itertools.combinations(near, 2) if b not in near[a] and len(near[a] & near[b]) >= 2}
    expected = {(min(a, b), max(a, b), n) for a, b, n in expected}
    table = spark.createDataFrame(pairs, "a long, b long")
    for split in (7, 2000):
        assert {tuple(r) for r in neighborhoods.common_neighbors(table, split=split).collect()} == expected


def test_shared_hubs_count_and_pairs_that_share_one_hub_alone_are_not_listed(spark):
    pairs = made_up_pairs()
    table = spark.createDataFrame(pairs, "a long, b long")
    plain = {tuple(r) for r in neighborhoods.common_neighbors(table, hub=10_000).collect()}
    for hub in (0, 2, 5):
        assert {tuple(r) for r in neighborhoods.common_neighbors(table, hub=hub).collect()} == plain
    star = spark.range(1, 3001).selectExpr("0L AS a", "id AS b")
    found = neighborhoods.common_neighbors(star.unionByName(spark.createDataFrame([(1, 5000), (2, 5000)], "a long, b long")))
    assert {tuple(r) for r in found.collect()} == {(1, 2, 2), (0, 5000, 2)}
    assert neighborhoods._hub_lists(neighborhoods.both_ways(star), 300).count() == 3000


def test_circles_are_folded_and_long_chains_followed(spark):
    chain = [(f"c{k:03}", f"c{k + 1:03}") for k in range(200)]
    circle = [(f"r{k}", f"r{(k + 1) % 7}") for k in range(7)]
    edges = spark.createDataFrame([*chain, *circle, ("x", "r3"), ("r5", "c199"), ("s", "s")], "src string, dst string")
    folded = reachability.fold_circles(edges.where("dst <> 'c199' or src = 'c198'"))
    assert {tuple(r) for r in folded.collect()} == {(f"r{k}", "r0") for k in range(7)}
    homes = spark.createDataFrame([("ann", "c000"), ("bob", "r2"), ("bob", "x"), ("cid", "x"), ("dee", "s"), ("eve", "alone")], "member string, id string")
    got = {r.id: r.members for r in reachability.members_within(edges, homes).collect()}
    assert got == {f"c{k:03}": 1 for k in range(199)} | {"c199": 3, "c200": 3} | {f"r{k}": 2 for k in range(7)} | {"x": 2, "s": 1, "alone": 1}


def test_circles_that_share_a_place_hold_the_same_members(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "b"), ("c", "d")], "src string, dst string")
    homes = spark.createDataFrame([("ann", "a"), ("bob", "c")], "member string, id string")
    assert {r.id: r.members for r in reachability.members_within(edges, homes).collect()} == dict.fromkeys("abcd", 2)


def test_people_are_typed_and_repeats_change_nothing(spark, tmp_path):
    facts = [  # made-up people
        ("<Ann>", "<livesIn>", "<B>"), ("<Ann>", "<livesIn>", "<A>"), ("<Ann>", "<hasLabel>", '"Zoe"@en'), ("<Ann>", "<hasLabel>", '"Ann "A"\n"@en'), ("<Ann>", "<hasLabel>", '"Anna"@de'),
        ("<Ann>", "<wasBornOnDate>", '"1961-02-30"^^xsd:date'), ("<Ann>", "<wasBornOnDate>", '"1961-04-02"^^xsd:date'), ("<Bob>", "<worksAt>", "<C>"), ("<Cid>", "<livesIn>", "<A>"), ("<Dee>", "<livesIn>", None),
    ]
    spark.createDataFrame(facts * 2, "s string, p string, o string").write.parquet(f"{tmp_path}/facts.parquet")
    got = {r.person: (r.name, str(r.born), r.homes, r.employers) for r in people.person_table(spark, str(tmp_path)).collect()}
    assert got == {"<Ann>": ('Ann "A"\n', "1961-04-02", ["<A>", "<B>"], []), "<Cid>": (None, "None", ["<A>"], [])}
