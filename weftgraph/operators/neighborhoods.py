"""Triangles and shared neighbours of an undirected graph.

Neighbour pairs are rows ``a, b`` with ``a < b``, each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.operators.similarity import salted_term_join
from weftgraph.session import cut_lineage, written


def neighbor_pairs(edges: DataFrame, vertices: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``a, b`` for every two different vertices that an edge joins in either direction.

    ``vertices`` has a column ``id``; edges with another end, or a null one, count for nothing.
    """
    pairs = edges.where(F.col(src) != F.col(dst)).select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct()
    known = vertices.select("id").distinct()
    return pairs.join(known.withColumnRenamed("id", "a"), "a", "left_semi").join(known.withColumnRenamed("id", "b"), "b", "left_semi").select("a", "b")


def both_ways(pairs: DataFrame) -> DataFrame:
    """``id, neighbor``: every pair seen from either end."""
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("neighbor")), F.struct(F.col("b").alias("id"), F.col("a").alias("neighbor")))).alias("e")).select("e.*")


def clustering(pairs: DataFrame) -> DataFrame:
    """``id, neighbors, triangles, clustering`` of every vertex with a neighbour.

    Each edge is directed from the end with fewer neighbours to the one with
    more, and triangles are looked up from their first vertex.  A hub then has
    few edges of its own, at most the square root of twice their number, so
    its neighbours are never all paired.
    """
    pairs = cut_lineage(pairs)
    degrees = cut_lineage(both_ways(pairs).groupBy("id").agg(F.count("neighbor").alias("neighbors")))
    of_a = degrees.select(F.col("id").alias("a"), F.struct("neighbors", "id").alias("ka"))
    of_b = degrees.select(F.col("id").alias("b"), F.struct("neighbors", "id").alias("kb"))
    keyed = pairs.join(of_a, "a").join(of_b, "b")
    directed = cut_lineage(keyed.select(F.least("ka", "kb").alias("low"), F.greatest("ka", "kb").alias("high")).select(F.col("low.id").alias("low"), "high"))
    first = directed.select("low", F.col("high").alias("x"))
    second = directed.select("low", F.col("high").alias("y"))
    wedges = first.join(second, "low").where("x < y").select("low", F.col("x.id").alias("x"), F.col("y.id").alias("y"))
    closing = directed.select(F.col("low").alias("x"), F.col("high.id").alias("y"))
    corners = wedges.join(closing, ["x", "y"]).select(F.explode(F.array("low", "x", "y")).alias("id"))
    counted = corners.groupBy("id").agg(F.count("id").alias("found"))
    triangles = F.coalesce("found", F.lit(0))
    possible = F.col("neighbors") * (F.col("neighbors") - 1) / 2
    return degrees.join(counted, "id", "left").select("id", "neighbors", triangles.alias("triangles"), F.when(possible > 0, triangles / possible).alias("clustering"))


def _hub_lists(around: DataFrame, most: int) -> DataFrame:
    """``id, hubs``: the sorted neighbours of each vertex that have more than ``most`` neighbours themselves."""
    hubs = around.groupBy(F.col("id").alias("neighbor")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).select("neighbor")
    return cut_lineage(around.join(hubs, "neighbor").groupBy("id").agg(F.array_sort(F.collect_list("neighbor")).alias("hubs")))


def common_neighbors(pairs: DataFrame, least: int = 2, split: int = 2000, hub: int = 300) -> DataFrame:
    """``a, b, common`` for every two vertices that are no neighbours but share at least ``least``.

    Every shared neighbour counts.  Most pairs around a hub, a vertex with more
    than ``hub`` neighbours, share nothing else, so they are never listed: two
    vertices meet over a shared neighbour that is no hub, or over the first two
    hubs that they share, and their other shared hubs are counted there.  What many
    vertices share is paired in blocks of about ``split`` by ``split``, dealt to
    different tasks.
    """
    if least < 2:
        hub = 1 << 62  # sharing one hub is enough then
    pairs = cut_lineage(pairs)
    around = both_ways(pairs)
    lists = _hub_lists(around, hub)
    few = around.groupBy(F.col("id").alias("neighbor")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= hub).select("neighbor")
    over_others = around.join(few, "neighbor").join(lists, "id", "left").select(F.array("neighbor").alias("via"), "id", "hubs")
    later = F.transform("hubs", lambda h, i: F.transform(F.slice("hubs", i + 2, F.size("hubs")), lambda g: F.array(h, g)))
    over_hubs = lists.where(F.size("hubs") > 1).select(F.explode(F.flatten(later)).alias("via"), "id", "hubs")
    meeting = written(over_others.unionByName(over_hubs), None, "meeting")
    left = meeting.select("via", F.col("id").alias("a"), F.col("hubs").alias("a_hubs"))
    right = meeting.select(F.col("via").alias("via2"), F.col("id").alias("b"), F.col("hubs").alias("b_hubs"))
    met = salted_term_join(left, right, "via", "via2", lambda x, y: x["a"] < y["b"], split, (["a"], ["b"]))
    met = met.select("a", "b", "via", F.coalesce(F.array_intersect("a_hubs", "b_hubs"), F.array().cast(lists.schema["hubs"].dataType)).alias("both"))
    other = F.size("via") == 1
    met = met.where(other | (F.slice("both", 1, 2) == F.col("via"))).select("a", "b", other.cast("long").alias("other"), F.size("both").alias("hubs"))
    shared = met.groupBy("a", "b").agg((F.sum("other") + F.max("hubs")).alias("common")).where(F.col("common") >= least)
    return shared.join(pairs, ["a", "b"], "left_anti")
