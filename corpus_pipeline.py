"""From raw documents to token files for training, in five stages.

Every stage takes what the one before it kept, as a Parquet table, and its
decisions take effect: low quality, near-duplicates and benchmark leaks go,
sources are mixed to their weights, and the mix is written as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weftgraph.llm.decontamination import clean_documents
from weftgraph.llm.jobs import GOOD, tokenizer_file
from weftgraph.llm.mixing import mixture
from weftgraph.llm.near_duplicates import without_near_duplicates
from weftgraph.llm.quality import quality_documents, train_quality
from weftgraph.llm.storage import kept
from weftgraph.llm.token_files import read_token_files, write_token_files


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_documents(docs, model, GOOD)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixture(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, as read back: one row per document in them."""
    return read_token_files(write_token_files(docs, tokenizer_file()))


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", free_of_benchmarks),
    ("source mix", mixed),
    ("token files", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
