"""Property graphs as two DataFrames: vertices with attributes, typed edges.

A :class:`PropertyGraph` holds resolved vertices (one row per id) and
distinct edges.  Endpoint attributes are attached with joins, which the
optimizer turns into broadcast joins at run time when the vertex table is
small enough and into shuffled joins otherwise (adaptive execution also
splits a skewed endpoint's partition).  Messages along edges are flat rows
aggregated with partial aggregation, so a vertex that receives a large
share of the edges never gathers them into one list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTRS = ("first_name", "last_name", "age")


@dataclass(frozen=True)
class PropertyGraph:
    vertices: DataFrame  # id + attribute columns, one row per id
    edges: DataFrame  # src, dst + edge columns, distinct rows

    def attributes(self) -> list[str]:
        return [c for c in self.vertices.columns if c != "id"]

    def triplets(self) -> DataFrame:
        """Every edge with the attributes of both ends (null if unknown).

        Columns: the edge columns, then ``src_<attr>`` and ``dst_<attr>``.
        """
        attrs = self.attributes()
        # Vertices resolved by an aggregation are already placed by id, and
        # adaptive execution splits a hot endpoint only between two plain
        # shuffles; rebalancing them makes the join shuffle both sides.
        vertices = self.vertices.hint("rebalance")
        src = vertices.select(
            F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs]
        )
        dst = vertices.select(
            F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs]
        )
        edge_cols = self.edges.columns
        return (
            self.edges.join(src, "src", "left")
            .join(dst, "dst", "left")
            .select(
                *edge_cols,
                *[f"src_{a}" for a in attrs],
                *[f"dst_{a}" for a in attrs],
            )
        )

    def find_vertices(self, predicate: Column, limit: int | None = 1) -> DataFrame:
        """Vertices matching ``predicate``, smallest ids first."""
        hits = self.vertices.where(predicate).orderBy("id")
        return hits.limit(limit) if limit is not None else hits

    def incident_count(self, attr: str, value: object) -> DataFrame:
        """One row ``n``: edges with a matching vertex at either end."""
        t = self.triplets()
        hit = (F.col(f"src_{attr}") == F.lit(value)) | (F.col(f"dst_{attr}") == F.lit(value))
        return t.where(F.coalesce(hit, F.lit(False))).agg(F.count(F.lit(1)).alias("n"))

    def neighbors(
        self, attr: str, value: object, out_attr: str, edge_filter: Column | None = None
    ) -> DataFrame:
        """``out_attr`` of the other end of edges touching a matching vertex.

        When both ends match, the destination is reported.  Duplicates stay.
        """
        t = self.triplets()
        if edge_filter is not None:
            t = t.where(edge_filter)
        src_hit = F.coalesce(F.col(f"src_{attr}") == F.lit(value), F.lit(False))
        dst_hit = F.coalesce(F.col(f"dst_{attr}") == F.lit(value), F.lit(False))
        return t.where(src_hit | dst_hit).select(
            F.when(src_hit, F.col(f"dst_{out_attr}")).otherwise(F.col(f"src_{out_attr}")).alias(
                out_attr
            )
        )

    def neighbor_mean(self, attr: str, exact: bool = False) -> DataFrame:
        """Mean of ``attr`` over each vertex's neighbours, both directions.

        Every edge sends the source's value to the destination and back; a
        self-loop sends twice to one vertex; unknown or null senders send
        nothing.  By default the mean is the integer sum divided by the
        count, truncated toward zero; ``exact`` gives the real mean.  Each
        known vertex that receives something gets a row with its attributes.
        """
        t = self.triplets()
        to_dst = t.select(F.col("dst").alias("id"), F.col(f"src_{attr}").alias("v"))
        to_src = t.select(F.col("src").alias("id"), F.col(f"dst_{attr}").alias("v"))
        got = (
            to_dst.unionByName(to_src)
            .where(F.col("v").isNotNull())
            .groupBy("id")
            .agg(F.sum(F.col("v").cast("bigint")).alias("_s"), F.count(F.lit(1)).alias("_n"))
        )
        if exact:
            mean = F.col("_s") / F.col("_n")
        else:
            mean = F.expr("_s div _n").cast("double")
        return got.join(self.vertices, "id").select(
            "id", mean.alias(f"mean_{attr}"), *self.attributes()
        )
