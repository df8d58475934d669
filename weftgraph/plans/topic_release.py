"""Releases of a topic model: three JSON-lines files, read with declared schemas, checked, and turned into tables.

A release folder holds ``topic_terms.json``, ``vocab.json`` and ``papers.json``,
one record a line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.functions.time import four_digit_year
from weftgraph.session import scratch_path
from weftgraph.sources.loaders import Loaded
from weftgraph.sources.tables import SCHEMAS, table_path
from weftgraph.sources.text import TOPIC_TERMS_JSON_SCHEMA

#: The fields of each file; topic terms have names of their own.
RELEASE_SCHEMAS = {"topic_terms": TOPIC_TERMS_JSON_SCHEMA, "vocab": SCHEMAS["vocab"], "papers": SCHEMAS["papers"]}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_RECORD = "_record"


@dataclass(frozen=True)
class Release:
    topic_terms: Loaded
    vocab: Loaded
    papers: Loaded


def read_release(spark: SparkSession, folder: str) -> Release:
    """The three files as tables; lines that are no record of their schema are set aside as text."""

    def loaded(name: str) -> Loaded:
        reader = spark.read.schema(f"{RELEASE_SCHEMAS[name]}, {_RECORD} string").option("columnNameOfCorruptRecord", _RECORD)
        rows = reader.option("timestampFormat", TIMESTAMP_FORMAT).json(f"{folder.rstrip('/')}/{name}.json")
        fits = rows.where(F.col(_RECORD).isNull()).drop(_RECORD)
        return Loaded(fits.withColumnsRenamed({"termId": "term_id", "topicId": "topic_id"}), rows.where(F.col(_RECORD).isNotNull()))

    return Release(*map(loaded, RELEASE_SCHEMAS))


def import_release(spark: SparkSession, folder: str, out_dir: str | None = None) -> str:
    """Turn a release into a folder of tables, which all topic jobs read; return that folder.

    Records that do not fit are written beside them as ``<name>_quarantine``.
    """
    out_dir = (out_dir or scratch_path(spark, "topic-release")).rstrip("/")
    release = read_release(spark, folder)
    for name in RELEASE_SCHEMAS:
        getattr(release, name).rows.write.parquet(table_path(out_dir, name))
        getattr(release, name).rejected.write.parquet(f"{out_dir}/{name}_quarantine")
    return out_dir


def release_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per period of an imported release, with what is incomplete or inconsistent in it.

    ``is_year``: the period is four digits.  ``term_rows, topics, no_weight,
    repeated, unknown_terms`` count topic terms, their topics, missing weights,
    rows that repeat a topic and term, and terms that the vocabulary lacks;
    ``papers, no_abstract`` count papers, once each.
    """
    terms, vocab, papers = (spark.read.parquet(table_path(tables_dir, name)) for name in RELEASE_SCHEMAS)
    cells = terms.groupBy("period", "topic_id", "term_id").agg(F.count(F.lit(1)).alias("n"), F.count("weight").alias("weighed"))
    rows = cells.groupBy("period").agg(
        F.sum("n").alias("term_rows"), F.sum(F.col("n") - F.col("weighed")).alias("no_weight"), F.sum(F.col("n") - 1).alias("repeated")
    )
    topics = terms.select("period", "topic_id").distinct().groupBy("period").agg(F.count("topic_id").alias("topics"))
    known = vocab.select(F.col("id").alias("term_id"))
    unknown = terms.select("period", "term_id").distinct().join(known, "term_id", "left_anti").groupBy("period").agg(F.count("term_id").alias("unknown_terms"))
    each = papers.groupBy("period", "paper_id").agg(F.count("abstract").alias("abstracts"))
    catalogue = each.groupBy("period").agg(F.count("paper_id").alias("papers"), F.count_if(F.col("abstracts") == 0).alias("no_abstract"))
    joined = rows.join(topics, "period", "left").join(unknown, "period", "left").join(catalogue, "period", "full")
    counts = ["term_rows", "topics", "no_weight", "repeated", "unknown_terms", "papers", "no_abstract"]
    return joined.select("period", four_digit_year("period").isNotNull().alias("is_year"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
