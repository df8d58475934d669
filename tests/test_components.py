"""Connected components agree with a union-find on any small graph."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from weftgraph.operators.components import ComponentsDidNotConverge, connected_components


def union_find(edges):
    parent: dict[int, int] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def labels(spark, edges, **kw):
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    return {r.id: r.component for r in connected_components(df, **kw).collect()}


@pytest.mark.parametrize(
    "edges",
    [
        [(i, i + 1) for i in range(30)],  # a long chain
        [(0, i) for i in range(1, 25)],  # a star
        [(i, (i + 1) % 12) for i in range(12)],  # a cycle
        [(9, 3), (3, 7), (100, 50), (50, 75), (75, 100)],  # two parts, any order
        [(5, 5), (6, 7)],  # a self-loop alone
    ],
    ids=["chain", "star", "cycle", "two-parts", "self-loop"],
)
def test_shapes(spark, edges):
    assert labels(spark, edges) == union_find(edges)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=60))
def test_random_graphs(spark, edges):
    assert labels(spark, edges) == union_find(edges)


def test_round_cap_raises(spark):
    with pytest.raises(ComponentsDidNotConverge):
        labels(spark, [(i, i + 1) for i in range(64)], max_rounds=1)
