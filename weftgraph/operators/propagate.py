"""Sending vertex values along edges, the inner step of PageRank and HITS.

One step joins a vertex vector ``(id, x)`` to the out-edges of each vertex
and sums ``x * weight`` per receiving vertex.  Done naively, every step
shuffles the whole edge list, and a vertex with a third of all edges puts a
third of the work in one task.  :class:`EdgeSpread` avoids both:

* edges are laid out once, hash-partitioned on ``(sender, shard)``, or on
  ``sender`` if none has several shards, and persisted until ``release``, so
  steps never move them again;
* a sender with more than ``shard_rows`` edges is cut into shards of about
  that size (by a hash of the receiver), so a hub's edges spread over many
  tasks.  Only these senders are looked up, in a list of at most ``edges /
  shard_rows`` rows that is broadcast; no join brings a hub's edges together;
* each step only moves the vector: every value is copied to the shards of
  its sender, hash-partitioned the same way as the edges, and joined without
  moving the edges;
* the per-receiver sum aggregates partially on the map side, so a receiver
  hub costs one row per task on the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weftgraph.session import cut_lineage, shuffle_partitions

DEFAULT_SHARD_ROWS = 1_000_000


@dataclass
class EdgeSpread:
    """Edges laid out for repeated propagation from senders to receivers."""

    edges: DataFrame  # sender, shard, receiver, weight, degree
    split: DataFrame | None  # sender, shards: the senders with several shards, if any
    partitions: int

    @classmethod
    def build(
        cls,
        edges: DataFrame,
        sender: str,
        receiver: str,
        weight: str | None = None,
        shard_rows: int = DEFAULT_SHARD_ROWS,
        partitions: int | None = None,
    ) -> "EdgeSpread":
        """Lay out ``edges``; ``weight`` defaults to 1 per edge."""
        if shard_rows < 1:
            raise ValueError("shard_rows must be positive")
        parts = partitions or shuffle_partitions(edges.sparkSession)
        e = edges.select(
            F.col(sender).alias("sender"),
            F.col(receiver).alias("receiver"),
            (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("weight"),
        )
        degrees = e.groupBy("sender").agg(F.count(F.lit(1)).alias("_deg"))
        split = cut_lineage(
            degrees.where(F.col("_deg") > shard_rows).select(
                "sender", "_deg", F.ceil(F.col("_deg") / F.lit(shard_rows)).cast("int").alias("_n")
            )
        )
        if split.isEmpty():
            split = None
            e = e.select("*", F.lit(None).cast("bigint").alias("_deg"), F.lit(1).alias("_n"))
        else:
            # At most edges / shard_rows rows: a proven bound.
            e = e.join(F.broadcast(split), "sender", "left")
            split = split.select("sender", F.sequence(F.lit(0), F.col("_n") - 1).alias("shards"))
        shard = F.pmod(F.xxhash64("receiver"), F.coalesce("_n", F.lit(1))).cast("int")
        keys = cls._keys(split)
        # A sender in one shard has its degree there; the others' is in the list.
        own = F.count(F.lit(1)).over(Window.partitionBy(*keys))
        laid = (
            e.withColumn("shard", shard)
            .repartition(parts, *keys)
            .select("sender", "shard", "receiver", "weight", F.coalesce("_deg", own).alias("degree"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        # The planner knows how cached rows are partitioned only once they are there.
        laid.count()
        return cls(laid, split, parts)

    @staticmethod
    def _keys(split: DataFrame | None) -> list[str]:
        """What edges are laid out and met by.

        A shard that is 0 everywhere is left out: as a constant it would drop out of
        the join, which would then no longer fit the layout and move every edge again.
        """
        return ["sender"] if split is None else ["sender", "shard"]

    def carry(self, values: DataFrame, id_col: str = "id", value_col: str = "x") -> DataFrame:
        """``sender, id, x, weight, degree``: each sender's value at every receiver ``id``, a row per edge.

        Senders without a value have no rows.
        """
        copies = values.select(F.col(id_col).alias("sender"), F.col(value_col).alias("x"))
        if self.split is not None:
            copies = copies.join(F.broadcast(self.split), "sender", "left").select(
                "sender",
                F.explode(F.coalesce(F.col("shards"), F.array(F.lit(0)))).alias("shard"),
                "x",
            )
        keys = self._keys(self.split)
        copies = copies.repartition(self.partitions, *keys)
        # Hash-build on the value side and stream the laid-out edges where
        # they sit; without the hint the planner may broadcast the edge
        # table from the driver on every step.
        met = copies.hint("shuffle_hash").join(self.edges, keys)
        return met.select("sender", F.col("receiver").alias("id"), "x", "weight", "degree")

    def send(
        self, values: DataFrame, id_col: str = "id", value_col: str = "x", shared: bool = False
    ) -> DataFrame:
        """``id, total``: per receiver, the sum of sender value times weight.

        With ``shared`` a sender's value is divided by its number of edges
        first, as PageRank shares a rank among out-links.  Senders without a
        value send nothing, and receivers that get nothing have no row.
        """
        weight = F.col("weight") / F.col("degree") if shared else F.col("weight")
        return self.carry(values, id_col, value_col).groupBy("id").agg(F.sum(F.col("x") * weight).alias("total"))

    def release(self) -> None:
        """Drop the persisted edges; results that were checkpointed stay."""
        self.edges.unpersist()
