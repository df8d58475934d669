"""Tables and files that jobs keep in the session's shared folder."""

from __future__ import annotations

import uuid

import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.session import scratch_path


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh folder and read back.

    Unlike a checkpoint, the table has a known size, so Spark broadcasts it in
    later joins only if it is small, and otherwise shuffles and can split it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``table``, a written one of narrow rows, marked for broadcast if it has at most ``rows``.

    Beyond that it is shuffled, as any large table.
    """
    return F.broadcast(table) if table.count() <= rows else table


def new_file(folder: str, suffix: str) -> str:
    """A name no other task or attempt uses; files of failed attempts are never read."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def opened(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path behind a URI or an absolute local path."""
    return pyarrow.fs.FileSystem.from_uri(path)
