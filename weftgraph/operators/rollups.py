"""Keyed rollups: sums by key and by key prefix, shares, quick previews.

All sums aggregate partially on the map side, so a key holding a large part
of the rows costs one row per task on the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.functions.numeric import safe_divide
from weftgraph.functions.text import delimited_fields, field_or_null, key_prefix
from weftgraph.operators.ordering import top_k


def sum_by_key(df: DataFrame, key: str, value: str, out_key: str | None = None) -> DataFrame:
    """``key, total, lines``: 64-bit sum of ``value`` and row count per key."""
    return df.groupBy(F.col(key).alias(out_key or key)).agg(
        F.sum(F.col(value).cast("bigint")).alias("total"),
        F.count(F.lit(1)).alias("lines"),
    )


def sum_by_prefix(
    df: DataFrame, key: str, value: str, sep: str = ".", out_key: str = "prefix"
) -> DataFrame:
    """As :func:`sum_by_key`, keyed on the text before the first ``sep``."""
    return df.groupBy(key_prefix(F.col(key), sep).alias(out_key)).agg(
        F.sum(F.col(value).cast("bigint")).alias("total"),
        F.count(F.lit(1)).alias("lines"),
    )


def share_of_prefix(df: DataFrame, key: str, value: str, sep: str = ".") -> DataFrame:
    """``key, prefix, total, prefix_total, share`` for every key.

    Key totals are computed first; prefix totals are then summed from that
    small table and joined back, so the rows are scanned once.
    """
    by_key = sum_by_key(df, key, value).select(
        F.col(key), key_prefix(F.col(key), sep).alias("prefix"), "total"
    )
    by_prefix = by_key.groupBy("prefix").agg(F.sum("total").alias("prefix_total"))
    return by_key.join(by_prefix, "prefix").select(
        key,
        "prefix",
        "total",
        "prefix_total",
        safe_divide(F.col("total").cast("double"), F.col("prefix_total")).alias("share"),
    )


def field_preview(
    df: DataFrame,
    line: str,
    index: int,
    n: int,
    order_by: list[Column | str],
    sep: str = " ",
) -> DataFrame:
    """``pos, value``: field ``index`` of the first ``n`` lines in order.

    Planned as a bounded top-n, not a full sort.
    """
    head = top_k(df, n, order_by, rank_col="pos")
    return head.select(
        "pos", field_or_null(delimited_fields(F.col(line), sep), index).alias("value")
    ).orderBy("pos")


__all__ = ["field_preview", "share_of_prefix", "sum_by_key", "sum_by_prefix"]
