"""Lineage is cut in the session's reliable checkpoint folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from weftgraph.session import checkpoint_root, cut_lineage, cut_lineage_observed, scratch_path


def test_scratch_tables_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root and root == spark.sparkContext.getCheckpointDir()
    a, b = scratch_path(spark, "t"), scratch_path(spark, "t")
    assert a.startswith(root.rstrip("/") + "/") and a != b


def test_cut_lineage_keeps_rows_and_observes_metrics(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("k"))
    cut = cut_lineage(df)
    assert sorted(r.k for r in cut.collect()) == sorted(r.k for r in df.collect())
    observed, seen = cut_lineage_observed(df, total=F.sum("k"), rows=F.count(F.lit(1)))
    assert seen["total"] == sum(i % 7 for i in range(100)) and seen["rows"] == 100
    assert observed.count() == 100
