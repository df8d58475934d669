"""Ordering operators: dense row numbers, global top-k, top-k per group.

None of them pulls a whole table into one task.  A global numbering over an
unpartitioned window would; :func:`dense_number` range-partitions instead and
adds per-partition offsets, and :func:`top_k_per_group` takes candidates in
salted sub-groups first so that a huge group is cut before the final sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftgraph.session import cut_lineage

ColumnLike = Column | str


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dense_number(df: DataFrame, order_by: Sequence[ColumnLike], name: str = "id") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in ``order_by`` order, with no gaps.

    Rows are range-partitioned on the sort keys, the partition assignment is
    fixed with a checkpoint (range bounds come from sampling), each partition
    numbers its rows locally, and the start offset of every partition comes
    from a running sum over the per-partition counts, a table with one row
    per partition.  Rows equal in all sort keys get distinct numbers in an
    arbitrary order among themselves; pass distinct rows for fixed numbers.
    """
    keys = _cols(order_by)
    ranged = cut_lineage(
        df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*keys)) - 1
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_start"),
    )
    # One row per partition: a proven size bound, so it can be broadcast.
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_start")
    )


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[ColumnLike],
    rank_col: str | None = "rank",
) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of ``k`` rows per partition, never a full sort.
    """
    keys = _cols(order_by)
    head = df.orderBy(*keys).limit(k)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    k: int,
    order_by: Sequence[ColumnLike],
    rank_col: str = "rank",
    salt_by: ColumnLike | None = None,
    salts: int = 16,
) -> DataFrame:
    """The first ``k`` rows of every group in ``order_by`` order, ranked 1..k.

    With ``salt_by``, each group is first cut to its top ``k`` within
    ``salts`` hash sub-groups of that column, so at most ``k * salts`` rows
    per group reach the final per-group sort however large the group is.
    """
    keys = _cols(order_by)
    if salt_by is not None:
        salt_col = F.col(salt_by) if isinstance(salt_by, str) else salt_by
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(salts)))
        w_salt = Window.partitionBy(*group_by, "_salt").orderBy(*keys)
        df = (
            salted.withColumn("_r", F.row_number().over(w_salt))
            .where(F.col("_r") <= k)
            .drop("_r", "_salt")
        )
    w = Window.partitionBy(*group_by).orderBy(*keys)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= k
    )
