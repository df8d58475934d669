"""Session helpers: where to cut lineage and where to write scratch tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is read
    from the session and used as is.  Only a local session without that
    setting gets a private folder, because on one machine a local folder is
    as reliable as the process itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="weftgraph-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
        "to cut lineage that survives the loss of an executor"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for tables a job writes."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Write ``df`` to ``folder/name``, which may not exist yet, and read it back.

    Without ``folder`` the table goes to a fresh one under the checkpoint root.
    """
    path = f"{(folder or scratch_path(df.sparkSession, name)).rstrip('/')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    Used between the rounds of iterative jobs so that plans stay small and a
    lost executor recomputes one round, not the whole history.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to pre-partition graphs."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cut_lineage_observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """As :func:`cut_lineage`, also returning aggregate ``metrics`` of ``df``.

    The metrics are computed in the same job that writes the checkpoint
    (``DataFrame.observe``), so an iterative job gets its per-round scalar,
    such as a total or a norm, without a second pass over the data.
    """
    checkpoint_root(df.sparkSession)
    observation = Observation()
    cut = df.observe(observation, *[m.alias(k) for k, m in metrics.items()]).checkpoint(eager=True)
    return cut, observation.get
