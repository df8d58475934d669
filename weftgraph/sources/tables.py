"""Declared schemas of the raw tables and a reader for a folder of them.

Every table is read with its schema spelled out, never inferred, so that a
changed file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # One row per line of an hourly view-count file, in arrival order.
    "hit_lines": "file_name string, arrived_at timestamp, line_no int, line string",
    # One row per knowledge-graph statement, split at tabs.
    "facts": "s string, p string, o string",
    # One row per hyperlink line src,dst; page ids compare as text.
    "links": "src string, dst string",
    # Vertex attributes of the social graph.
    "members": "id bigint, first_name string, last_name string, age int",
    # Directed, typed edges of the social graph.
    "ties": "src bigint, dst bigint, kind string, strength int",
    # Per-year topic model output: one row per (period, topic, term).
    "topic_terms": "period string, term_id string, topic_id bigint, weight double",
    # Vocabulary of the topic model.
    "vocab": "id string, term string",
    # Paper catalogue.
    "papers": (
        "paper_id string, period string, title string, categories array<string>, "
        "abstract string, updated_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
