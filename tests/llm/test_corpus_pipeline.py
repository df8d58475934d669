"""All stages of the pipeline in turn, on made-up documents with odd rows."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_small_tables import words
from weftgraph.llm.jobs import tokenizer_file

DOCS = "doc_id bigint, text string, source string, node string, score string"


def prose(seed: int) -> str:
    return " ".join(words(seed, 60)).capitalize() + "."


@pytest.fixture
def tables(spark, tmp_path):
    """Good and bad documents, copies, a benchmark leak and odd rows; ``node`` and ``score`` clash with working columns."""
    rows = [(k, prose(k), "ab"[k % 2], "n", "s") for k in range(200)]
    rows += [(k, " ".join(f"{w}***" for w in words(k, 40)), "a", "n", "s") for k in range(200, 300)]
    rows += [(300 + k, prose(k), "b", None, None) for k in range(20)]  # exact copies
    rows += [(320 + k, prose(k).replace(" ", " more ", 1), "b", "n", "s") for k in range(20)]  # near copies
    rows += [(400, f"{prose(900)} {prose(901)}", None, "n", "s"), (401, None, None, "n", "s"), (402, "", "a", "n", "s"), (None, prose(902), "a", "n", "s")]
    rows += [(403, prose(903), "b", "n", "s")] * 2
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 200), 0) for k in range(300)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(901)), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), {r[0]: r[1] for r in rows}


def test_each_stage_takes_effect(spark, tables):
    folder, texts = tables
    # Token files hold a missing id as the smallest number.
    texts[-(1 << 63)] = texts.pop(None)
    written = corpus_pipeline.run(spark, folder).collect()
    times = Counter(r.doc_id for r in written)
    # Both sources are taken at most twice, and no clean document is lost before the mix.
    assert set(times) <= {*range(200), 401, 402, 403, -(1 << 63)} and max(times.values()) <= 2
    assert len(set(times) & set(range(200))) > 150
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for r in written:
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_stages_keep_clean_documents_and_their_columns(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "source", "node", "score"]
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert not kept["quality classifier"] & set(range(200, 300)) and set(range(200)) <= kept["quality classifier"]
    assert not kept["near-duplicates"] & set(range(300, 340)) and set(range(200)) <= kept["near-duplicates"]
    assert kept["near-duplicates"] - kept["benchmark decontamination"] == {400}


def test_no_documents_give_no_tokens(spark, tables, tmp_path):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
