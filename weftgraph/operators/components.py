"""Weakly connected components of an edge list, on DataFrames.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014), which finish in
O(log^2 n) rounds instead of the graph diameter that plain minimum-label
propagation needs.  Edges are kept flat and canonical, ``(hi, lo)`` with
``hi > lo``, and every round is a join plus a partially aggregated minimum,
so a vertex with millions of neighbours is never gathered into one row.
Each round's edge set is checkpointed, which keeps plans small and makes a
lost executor cost one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.session import cut_lineage


class ComponentsDidNotConverge(RuntimeError):
    """Raised instead of returning partial labels when the round cap is hit."""


def _canonical(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .select(
            F.greatest(src, dst).alias("hi"),
            F.least(src, dst).alias("lo"),
        )
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    # m(u) = min(u, smaller neighbours of u); every larger neighbour v of u
    # is re-attached to m(u).
    # Repeated edges are left in: the small-star step that always follows
    # removes them with its own final distinct.
    # Rebalancing the minima makes the join shuffle both sides, which lets
    # adaptive execution split the edges of a large star's centre.
    mins = e.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m")).hint("rebalance")
    return e.join(mins, e["lo"] == mins["u"], "left").select(
        F.col("hi"), F.coalesce(F.col("m"), F.col("lo")).alias("lo")
    )


def _small_star(e: DataFrame) -> DataFrame:
    # For every u, its smaller neighbours and u itself are attached to the
    # smallest of them.  The minima are rebalanced as in the large star, for
    # vertices with a large id and very many neighbours.
    mins = e.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m")).hint("rebalance")
    joined = e.join(mins, e["hi"] == mins["u"])
    to_min = joined.select(F.col("hi"), F.col("m").alias("lo"))
    others = joined.where(F.col("lo") != F.col("m")).select(
        F.col("lo").alias("hi"), F.col("m").alias("lo")
    )
    return to_min.unionByName(others).distinct()


def connected_components(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    max_rounds: int = 64,
) -> DataFrame:
    """``id, component`` for every vertex on an edge; the label is the
    smallest id connected to it.  Edges are treated as undirected.

    Vertices on no edge (or only on self-loops) have no row.  Raises
    :class:`ComponentsDidNotConverge` when ``max_rounds`` pairs of rounds do
    not reach stars.
    """
    e = cut_lineage(_canonical(edges, src, dst))
    loops = edges.where(F.col(src) == F.col(dst)).select(F.col(src).alias("id"))
    for _ in range(max_rounds):
        e = cut_lineage(_small_star(_large_star(e)))
        # Done when every component is a star around its minimum: each
        # non-centre has exactly one neighbour, and no centre has a smaller
        # neighbour of its own.
        his = e.select(F.col("hi").alias("lo"))
        centre_not_min = e.join(his, "lo", "left_semi").select(F.col("lo").alias("v"))
        two_centres = (
            e.groupBy("hi").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
            .select(F.col("hi").alias("v"))
        )
        if centre_not_min.unionByName(two_centres).isEmpty():
            members = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
            roots = e.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
            labelled = members.unionByName(roots)
            # A vertex whose only edge is a self-loop is its own component.
            alone = loops.join(labelled, "id", "left_anti").distinct().select(
                "id", F.col("id").alias("component")
            )
            return labelled.unionByName(alone)
    raise ComponentsDidNotConverge(f"no convergence within {max_rounds} rounds")


def component_edges(edges: DataFrame, labels: DataFrame, src: str = "src") -> DataFrame:
    """The edges with the component label of their source vertex."""
    return edges.join(
        labels.select(F.col("id").alias(src), "component"), src, "left"
    )
