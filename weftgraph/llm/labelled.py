"""Labelled rows for training text classifiers, with a fixed held-out fifth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.storage import broadcast_if_small, kept


def held_out(doc_id: Column) -> Column:
    """Whether the CRC-32 of the id as text is a multiple of 5; such rows teach nothing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents outside the held-out fifth.

    The rows are those with the smallest hash of their id, whatever the order
    of the tables.  Rows without an id or a label teach nothing.
    """
    usable = labels.select("doc_id", F.col(label).cast("double").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0.0, 1.0) & ~held_out(F.col("doc_id"))
    )
    chosen = usable.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = broadcast_if_small(kept(chosen, "training-rows"))
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
