"""Readers for raw delimited text and JSON lines.

Delimited files are read as lines and split with ``split`` rather than with
the CSV reader, because quotes are data in these files and the CSV reader
would strip them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.functions.text import delimited_fields, field_or_null


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: ``value string``."""
    return spark.read.text(path)


def read_lines_ending_at_line_feeds(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_lines`, but a carriage return is part of its line."""
    return spark.read.text(path, lineSep="\n")


def facts_from_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Split tab-separated statements into ``s, p, o``; later fields ignored.

    A line with fewer than three fields has a null ``o``.
    """
    f = delimited_fields(F.col(col), "\t")
    return lines.select(
        field_or_null(f, 0).alias("s"),
        field_or_null(f, 1).alias("p"),
        field_or_null(f, 2).alias("o"),
    )


def links_from_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Split ``src,dst`` lines; ids stay text, a missing end becomes empty."""
    f = delimited_fields(F.col(col), ",")
    return lines.select(
        F.coalesce(field_or_null(f, 0), F.lit("")).alias("src"),
        F.coalesce(field_or_null(f, 1), F.lit("")).alias("dst"),
    )


def members_from_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Split ``id,first,last,age`` lines into typed member columns."""
    f = delimited_fields(F.col(col), ",")
    return lines.select(
        field_or_null(f, 0).try_cast("bigint").alias("id"),
        field_or_null(f, 1).alias("first_name"),
        field_or_null(f, 2).alias("last_name"),
        field_or_null(f, 3).try_cast("int").alias("age"),
    )


def ties_from_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Split ``src,dst,kind,strength`` lines into typed tie columns."""
    f = delimited_fields(F.col(col), ",")
    return lines.select(
        field_or_null(f, 0).try_cast("bigint").alias("src"),
        field_or_null(f, 1).try_cast("bigint").alias("dst"),
        field_or_null(f, 2).alias("kind"),
        field_or_null(f, 3).try_cast("int").alias("strength"),
    )


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON lines with a declared schema (never inferred)."""
    return spark.read.schema(schema).json(path)


# Field names as the topic model writes them.
TOPIC_TERMS_JSON_SCHEMA = "period string, termId string, topicId bigint, weight double"


def topic_terms_from_json(spark: SparkSession, path: str) -> DataFrame:
    """Topic-term rows from JSON lines, renamed to snake case."""
    return read_json(spark, path, TOPIC_TERMS_JSON_SCHEMA).select(
        "period",
        F.col("termId").alias("term_id"),
        F.col("topicId").alias("topic_id"),
        "weight",
    )
