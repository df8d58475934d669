"""SentencePiece ids, periodic runs and ranked search against plain versions on made-up texts."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from weftgraph.llm import periodic_runs, piece_tokens, ranked_search
from weftgraph.llm.distinct_words import numbered_words, parts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id bigint, text string, ids string, term string, m string"
#: Made-up fragments that meet in odd ways: spaces, marks, other scripts, control strings.
FRAGMENTS = ["a", "b", "the", " ", "  ", "\n", "é", "ß", "▁", "中", "文", "的", "😀", "\x00", "--", "=", ".", "1", "er", "in", " t", " " * 17, "ﬁ", "́", "А", "ing", "<s>", " "]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows; the last three columns clash with names that the operators use."""
    texts = ["to be or not to be", None, "", " \n ", "x " * 30_000, "ab" * 40_000, "To BE, or?", "to be or not to be", "É é E e 中文 b2b"]
    rows = [(k, t, "x", "y", "z") for k, t in enumerate(texts)] + [(0, texts[0], "x", "y", "z"), (None, "to be", "x", "y", "z")]
    return spark.createDataFrame(rows, DOCS)


def test_numbered_words_are_the_words_of_each_text():
    texts = pa.array(["a b a", None, "", "b", " c\td ", "a"])
    numbers, bounds, words = numbered_words(texts)
    named = [words[n].as_py().decode() for n in numbers.tolist()]
    assert [named[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [["a", "b", "a"], [], [], ["b"], ["c", "d"], ["a"]]
    assert [(s.start, s.stop) for s in parts(texts, 5)] == [(0, 3), (3, 4), (4, 5), (5, 6)]


def test_pieces_are_those_of_the_library():
    from sentencepiece import SentencePieceProcessor

    library, model, chosen = SentencePieceProcessor(model_file=MODEL), piece_tokens.load_pieces(MODEL), random.Random(1)
    texts = ["", None, " ", " " * 16, " " * 100 + "word", " " * 999, "a" * 999, "-" * 777, "".join(chosen.choices("etaoinshrdlu", k=20_000))]
    texts += ["".join(chosen.choices(FRAGMENTS, k=chosen.randint(0, 60))) for _ in range(3000)]
    ids, bounds = model.encode(pa.array(texts, pa.string()))
    decoded = model.decode(ids.astype(np.int64), bounds).to_pylist()
    for k, text in enumerate(texts):
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert ids[bounds[k] : bounds[k + 1]].tolist() == expected, repr(text)
        assert decoded[k] == library.decode(expected), repr(text)


def test_windows_do_not_change_the_ids(monkeypatch):
    model, chosen = piece_tokens.load_pieces(MODEL), random.Random(2)
    texts = pa.array(["".join(chosen.choices(FRAGMENTS, k=50)) for _ in range(200)])
    whole = model.encode(texts)
    monkeypatch.setattr(piece_tokens, "WINDOW_BYTES", 7)
    assert all(np.array_equal(a, b) for a, b in zip(whole, model.encode(texts), strict=True))


def test_piece_columns_of_odd_rows(docs):
    model = piece_tokens.load_pieces(MODEL)
    rows = piece_tokens.with_piece_text(piece_tokens.with_piece_ids(docs, model), model)
    assert rows.columns == [*docs.columns, "decoded"]
    got = rows.collect()
    assert len(got) == docs.count() and all(r.decoded == (r.text or "") for r in got)
    assert piece_tokens.with_piece_ids(docs.limit(0), model).count() == 0


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found, n = set(), len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length, part = j - i + q, words[i : j + q]
            if length >= max(6, 4 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.add((i, length, q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_text(chosen: random.Random) -> list[str]:
    words = []
    for _ in range(chosen.randint(0, 4)):
        size, letters = chosen.choice([1, 2, 3, 5, 8, 9, 15, 16, 17, 31, 33, 40]), chosen.choice(["ab", "abc", "abcdefghijklmnop"])
        words += chosen.choices(letters, k=chosen.randint(0, 20))
        words += (chosen.choices(letters, k=size) * 9)[: int(size * chosen.choice([1, 3.9, 4, 4.3, 5, 7.5]))]
    return words


def test_all_runs_are_found():
    chosen = random.Random(3)
    texts = [repetitive_text(chosen) for _ in range(600)]
    numbers, bounds, _ = numbered_words(pa.array([" ".join(t) for t in texts]))
    text, *runs = periodic_runs.find_runs(numbers, bounds)
    for k, words in enumerate(texts):
        assert list(zip(*[column[text == k].tolist() for column in runs], strict=True)) == plain_runs(words), words


def test_run_digests_of_odd_rows(spark, docs):
    more = spark.createDataFrame([(50, "start " + "a b c " * 5 + "end " + "z " * 5 + "z"), (51, "q r " * 4 + "x " + "s t " * 4)], "doc_id bigint, text string")
    found = periodic_runs.periodic_runs(docs.select("doc_id", "text").unionByName(more))
    texts = {r.doc_id: r.collapsed for r in found.collect()}
    assert texts[50] == "start a b c end z" and texts[4] == "x" and texts[1] == texts[2] == texts[3] == ""
    got = {r.doc_id: r for r in periodic_runs.run_digests(found).collect()}
    assert got[50][1:6] == (2, 17, 6, 1, 6000) and got[51][1:6] == (2, 0, 8, 2, 4000)
    assert got[50].runs_sha256 == hashlib.sha256(b"1,15,3\n17,6,1\n").hexdigest()
    assert got[1][1:7] == (0, None, None, None, None, hashlib.sha256(b"").hexdigest())
    assert periodic_runs.periodic_runs(docs).count() == docs.count()
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def plain_search(texts: dict[int, str], query: str, k: int) -> list[tuple[int, int, int]]:
    def terms(text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text))

    counted = {i: collections.Counter(terms(t)) for i, t in texts.items() if terms(t)}
    count, total = len(counted), sum(c.total() for c in counted.values())
    scores = collections.Counter()
    for term in set(terms(query)):
        df = sum(term in c for c in counted.values())
        weight = math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
        for i, c in counted.items():
            if c[term]:
                scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 20 * (50 + 50 * c.total() * count // total)))
    ranked = sorted((-score, i) for i, score in scores.items() if score > 0)[:k]
    return [(rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)]


@pytest.mark.parametrize("at_once", [1000, 3])
def test_search_returns_the_best_of_all_documents(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    chosen = random.Random(4)
    vocabulary = [f"w{int(chosen.expovariate(0.05))}" for _ in range(500)] + ["É", "é", "中文", "A-b"]
    texts = {k: " ".join(chosen.choices(vocabulary, k=chosen.choice([3, 20, 21, 22, 300]))) for k in range(600)}
    texts |= {k: texts[k % 600] for k in range(600, 700)}  # equal scores
    queries = {k: " ".join(chosen.choices(vocabulary, k=8)) for k in range(10)} | {10: "", 11: "nowhere", 12: "W1 w1 É"}
    index = ranked_search.build_index(spark.createDataFrame([*texts.items(), (700, None), (None, "w1")], "doc_id bigint, text string").repartition(5))
    got = collections.defaultdict(list)
    for r in ranked_search.search(index, spark.createDataFrame([*queries.items(), (13, None)], "item_id bigint, text string"), k=20).collect():
        got[r.item_id].append((r["rank"], r.doc_id, r.score))
    for k, query in queries.items():
        assert sorted(got[k]) == plain_search(texts, query, 20), query


def test_a_search_task_holds_one_part_of_the_index_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PART_BYTES", 1000)
    texts = spark.range(400).selectExpr("id AS doc_id", "concat('word', id % 7, repeat(' more', CAST(id % 90 AS int))) AS text").coalesce(1)
    rows = texts.toArrow().to_batches()
    sizes = [sum(len(ids) for ids in part["doc_ids"].to_pylist()) for part in ranked_search._grouped(iter(rows), 400, 18_000)]
    assert sum(sizes) == 400 and len(sizes) > 50
    index = ranked_search.build_index(texts)
    read = list(ranked_search._parts(iter(index.parts.toArrow().to_batches())))
    assert sum(len(ids) for part in read for ids in part["doc_ids"].to_pylist()) == 400


def test_search_of_odd_rows(spark, docs):
    index = ranked_search.build_index(docs)
    found = ranked_search.search(index, spark.createDataFrame([(1, "be"), (None, "b2b"), (1, "not")], "item_id bigint, text string"))
    assert [(r.item_id, r["rank"], r.doc_id) for r in found.orderBy("item_id", "rank").collect()] == [(None, 1, 8), (1, 1, 0), (1, 2, 0), (1, 3, 7), (1, 4, 6)]
    assert ranked_search.search(ranked_search.build_index(docs.limit(0)), spark.createDataFrame([(1, "be")], "item_id bigint, text string")).count() == 0
    assert ranked_search.search(index, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
