"""The operators applied to a folder of tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.llm.decontamination import contaminated_documents
from weftgraph.llm.labelled import held_out
from weftgraph.llm.line_rules import judged_documents
from weftgraph.llm.mixing import mixed_documents
from weftgraph.llm.near_duplicates import near_duplicate_groups
from weftgraph.llm.piece_tokens import load_pieces, with_piece_ids, with_piece_text
from weftgraph.llm.quality import train_quality, with_quality
from weftgraph.llm.ranked_search import build_index, search
from weftgraph.llm.token_files import read_token_files, write_token_files
from weftgraph.llm.toxicity import toxicity_scores, train_toxicity
from weftgraph.llm.warc import read_archives, write_archives

TOKENIZER, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Scores from which a text counts as toxic, and as good.
TOXIC, GOOD = 0.5, 0.3


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _verdicts(scored: DataFrame, least: float) -> DataFrame:
    predicted = (F.col("score") >= least).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being toxic; the held-out fifth tests the model."""
    docs = _read(spark, data_dir, "documents")
    model = train_toxicity(docs, _read(spark, data_dir, "labels"))
    return _verdicts(toxicity_scores(docs, model), TOXIC)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    return near_duplicate_groups(_read(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and list the records written."""
    return read_archives(write_archives(_read(spark, data_dir, "pages")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being of good quality; the held-out fifth tests the model."""
    docs = _read(spark, data_dir, "documents")
    model = train_quality(docs, _read(spark, data_dir, "labels"))
    return _verdicts(with_quality(docs, model), GOOD)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return contaminated_documents(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line-first rules for every document."""
    return judged_documents(_read(spark, data_dir, "documents")).drop("cleaned_text")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to token files, and list what the files hold."""
    return read_token_files(write_token_files(_read(spark, data_dir, "documents"), tokenizer_file()))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    mixed = mixed_documents(_read(spark, data_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with SentencePiece and decode them again: counts and digests."""
    model = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    encoded = with_piece_ids(_read(spark, data_dir, "documents").select("doc_id", "text"), model)
    return with_piece_text(encoded, model).select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by a ranked word search."""
    return search(build_index(_read(spark, data_dir, "documents")), _read(spark, data_dir, "benchmark"))
