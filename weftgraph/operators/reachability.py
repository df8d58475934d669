"""What can be reached along directed edges, over chains of any length and through circles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.session import cut_lineage


def fold_circles(edges: DataFrame) -> DataFrame:
    """``id, circle`` for vertices on a circle that follows each vertex's first edge.

    ``circle`` is the smallest id on it.  Every vertex points at its smallest
    successor; pointers double their reach each round, so the rounds grow with
    the logarithm of the longest circle.  Circles along other edges are not
    found here.
    """
    start = edges.where("src <> dst").groupBy("src").agg(F.min("dst").alias("to"))
    jumps = cut_lineage(start.select(F.col("src").alias("id"), "to", F.col("src").alias("least")))
    reach = 1
    while True:
        # A vertex whose chain has ended lies on no circle.
        ahead = jumps.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("least").alias("seen"))
        jumps = cut_lineage(jumps.join(ahead, "to").select("id", F.col("next").alias("to"), F.least("least", "seen").alias("least")))
        reach *= 2
        if reach >= jumps.count():
            break
    # After that many steps every pointer ends on a circle, and each vertex of one is met.
    return jumps.join(jumps.select(F.col("to").alias("id")).distinct(), "id", "left_semi").select("id", F.col("least").alias("circle"))


def reachable(edges: DataFrame) -> DataFrame:
    """``src, dst`` for every chain of one or more edges from ``src`` to ``dst``, each pair once.

    Chains double in length each round.
    """
    found = cut_lineage(edges.select("src", "dst").distinct())
    count = found.count()
    while True:
        onward = found.select(F.col("src").alias("dst"), F.col("dst").alias("end"))
        longer = found.join(onward, "dst").select("src", F.col("end").alias("dst"))
        found = cut_lineage(found.unionByName(longer).distinct())
        before, count = count, found.count()
        if count == before:
            return found


def members_within(inside: DataFrame, members: DataFrame) -> DataFrame:
    """``id, members``: how many distinct members each vertex holds, those of vertices inside it included.

    ``inside`` has ``src, dst`` for src directly inside dst, and ``members``
    has ``member, id``.  Vertices on a circle lie in one another, and are folded
    into one before chains are followed; a circle of n vertices that
    :func:`fold_circles` leaves is followed too, as n * n pairs.  A member counts
    once.  Vertices that hold nobody have no row.
    """
    circles = cut_lineage(fold_circles(inside))
    as_src, as_dst = (circles.select(F.col("id").alias(c), F.col("circle").alias(f"{c}_circle")) for c in ("src", "dst"))
    folded = inside.join(as_src, "src", "left").join(as_dst, "dst", "left").select(
        F.coalesce("src_circle", "src").alias("src"), F.coalesce("dst_circle", "dst").alias("dst")
    )
    above = reachable(folded.where("src <> dst"))
    placed = members.join(circles, "id", "left").select("member", F.coalesce("circle", "id").alias("src")).distinct()
    upward = placed.join(above, "src").select("member", F.col("dst").alias("group"))
    held = upward.unionByName(placed.withColumnRenamed("src", "group")).distinct().groupBy("group").agg(F.count("member").alias("members"))
    # The number of a folded circle belongs to all its vertices.
    return held.join(circles.withColumnRenamed("circle", "group"), "group", "left").select(F.coalesce("id", "group").alias("id"), "members")
