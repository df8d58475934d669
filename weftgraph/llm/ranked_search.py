"""Ranked search over a length-stratified index.

The score of a term in a document depends on how often it occurs (``tf``) and on
the document's length, through a whole number ``m``.  The index groups documents
of equal ``m`` and orders each term's postings there by ``tf``.  A search works out
the impact of a term once for each ``tf``, and from the highest ones a bound on
what a query can score in the group.  Groups are visited from the highest bound
down, and are left out once the bound is below the results already found.

Groups lie in Arrow files, in parts made from a few megabytes of text.  Tasks read
these one at a time, so what a task holds does not grow with the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.distinct_words import PART_BYTES, numbered_words, parts
from weftgraph.llm.storage import broadcast_if_small, kept, new_file, opened
from weftgraph.llm.words import table, text_bytes
from weftgraph.operators.ordering import top_k_per_group
from weftgraph.session import scratch_path

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM_BYTES = (table(_UPPER + _LOWER + _DIGITS) > 0) | (np.arange(256) > 127)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[list(_UPPER.encode())] = list(_LOWER.encode())
#: Queries searched in one pass over the index.
QUERIES_AT_ONCE = 1000


def terms_of(text: Column) -> Column:
    """The terms of a text, only A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(TERM), F.lit(0))


def _term_counts(texts: pa.Array) -> np.ndarray:
    """The number of terms of each text."""
    counts = [np.zeros(0, np.int64)]
    for part in parts(texts):
        data, breaks = text_bytes(texts[part])
        inside = TERM_BYTES[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = breaks[breaks < len(data)]
        first[begins] = inside[begins]
        counts.append(np.diff(np.searchsorted(np.flatnonzero(first), breaks)))
    return np.concatenate(counts)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = _term_counts(batch["text"])
        yield pa.RecordBatch.from_pydict({"documents": [int((n > 0).sum())], "terms": [int(n.sum())]})


def _lists(bounds: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def _in_order(batches: Iterator[pa.RecordBatch], documents: int, terms: int) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """The documents with terms, in the order of ``m``, a few megabytes at a time."""
    for batch in batches:
        n = _term_counts(batch["text"])
        m = 100 - 50 + (50 * n * documents) // terms
        order = np.argsort(m, kind="stable")
        order = order[n[order] > 0]
        sizes = pc.binary_length(batch["text"]).take(pa.array(order)).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // PART_BYTES
        for rows in np.split(order, np.flatnonzero(np.diff(part)) + 1):
            if len(rows):
                yield m[rows], batch.take(pa.array(rows))


def _grouped(batches: Iterator[pa.RecordBatch], documents: int, terms: int) -> Iterator[pa.RecordBatch]:
    """The groups of a few megabytes of text at a time."""
    for m, part in _in_order(batches, documents, terms):
        numbers, bounds, words = numbered_words(part["text"], TERM_BYTES, _FOLD)
        new = np.append(True, np.diff(m) != 0)
        group, first = np.cumsum(new) - 1, np.flatnonzero(new)
        document = np.repeat(np.arange(len(m)), np.diff(bounds))
        postings, tf = np.unique(document * len(words) + numbers, return_counts=True)
        document, term = np.divmod(postings, max(1, len(words)))
        order = np.lexsort((tf, term, group[document]))
        document, term, tf = document[order], term[order], tf[order]
        key = group[document] * len(words) + term
        starts = np.flatnonzero(np.append(True, np.diff(key) != 0)[: len(key)])
        held = np.diff(np.append(starts, len(key)))
        edges = np.arange(len(first) + 1)
        by_term, by_posting = np.searchsorted(group[document[starts]], edges), np.searchsorted(group[document], edges)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(m[first]),
                _lists(np.append(first, len(m)), part["doc_id"]),
                _lists(by_term, words.take(pa.array(term[starts])).cast(pa.string())),
                _lists(by_term, pa.array(held, pa.int32())),
                _lists(by_posting, pa.array(tf, pa.int32())),
                _lists(by_posting, pa.array(document - first[group[document]], pa.int32())),
            ],
            ["m", "doc_ids", "terms", "held", "tf", "document"],
        )


def _indexer(folder: str, documents: int, terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count = new_file(folder, ".arrow"), 0
        groups = _grouped(batches, documents, terms)
        first = next(groups, None)
        if first is not None:
            files, name = opened(path)
            files.create_dir(name.rpartition("/")[0])
            with files.open_output_stream(name) as out, pa.ipc.new_file(out, first.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as file:
                for count, part in enumerate(chain([first], groups), 1):
                    file.write_batch(part)
        yield pa.RecordBatch.from_pydict({"path": pa.array([path] * count, pa.string()), "part": pa.array(range(count), pa.int32())})

    return run


def _parts(batches: Iterator[pa.RecordBatch], columns: list[int] | None = None) -> Iterator[pa.RecordBatch]:
    """The parts of the index that the rows ``path, part`` name, one at a time."""
    for batch in batches:
        for path, rows in groupby(batch.to_pylist(), key=lambda r: r["path"]):
            files, name = opened(path)
            with files.open_input_file(name) as source, pa.ipc.open_file(source, options=pa.ipc.IpcReadOptions(included_fields=columns or [])) as file:
                for row in rows:
                    yield file.get_batch(row["part"])


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each part hold each of its terms."""
    for part in _parts(batches, [2, 3]):
        words = part["terms"].flatten().dictionary_encode()
        held = np.bincount(words.indices.to_numpy(), part["held"].flatten().to_numpy(), len(words.dictionary))
        yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(held.astype(np.int64))], ["term", "held"])


@dataclass(frozen=True)
class StratifiedIndex:
    """Where the ``parts`` of the index lie, ``path, part``; how many documents have a term.

    A part holds groups of documents with equal ``m``.  A group has ``doc_ids``, its ``terms``, how many documents ``held`` each, and,
    term by term, ``tf`` and the ``document``'s place in ``doc_ids`` for each of these.
    Every part has groups of its own, so an ``m`` has several.
    """

    parts: DataFrame
    documents: int


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> StratifiedIndex:
    """Index every term of every whole text.

    Texts without a term, null ones among them, match nothing and are left out,
    and so are rows without an id, which could not be returned.  Repeated rows
    are documents of their own.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.where("doc_id is not null")
    total = rows.mapInArrow(_sizes, "documents bigint, terms bigint").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).first()
    documents, terms = total["documents"] or 0, total["terms"] or 1
    # Every task groups the documents it reads: no text is shuffled, and a common m is no hot key.
    folder = scratch_path(docs.sparkSession, "search-index")
    parts = kept(rows.mapInArrow(_indexer(folder, documents, terms), "path string, part int"), "search-index-parts")
    # Parts are dealt out evenly, to as many tasks as wrote them.
    tasks = max(1, parts.select("path").distinct().count())
    return StratifiedIndex(parts.repartitionByRange(tasks, "path", "part"), documents)


@dataclass
class _Queries:
    """Distinct terms of some queries, and for each term the queries that ask for it."""

    terms: pa.Array
    weights: np.ndarray
    ends: np.ndarray
    queries: np.ndarray
    count: int

    def asking(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``term`` and each query with it: the place in ``term``, and the query."""
        before = np.append(0, self.ends)
        counts = before[term + 1] - before[term]
        upto = np.cumsum(counts)
        place = np.repeat(np.arange(len(term)), counts)
        return place, self.queries[np.arange(len(place)) + np.repeat(before[term] - upto + counts, counts)]


class _Group:
    """The part of an index row that some queries ask for."""

    def __init__(self, row: dict, queries: _Queries) -> None:
        number = pc.index_in(row["terms"].values, value_set=queries.terms)
        asked = np.flatnonzero(pc.is_valid(number).to_numpy(zero_copy_only=False))
        self.term = number.take(pa.array(asked)).to_numpy().astype(np.int64)
        held = row["held"].values.to_numpy()
        last = np.cumsum(held)
        self.held = held[asked]
        upto = np.cumsum(self.held)
        posting = np.arange(self.held.sum()) + np.repeat(last[asked] - upto, self.held)
        self.document = row["document"].values.to_numpy()[posting]
        self.doc_ids = row["doc_ids"].values.to_numpy()
        levels, level = np.unique(row["tf"].values.to_numpy()[posting].astype(np.int64), return_inverse=True)
        impact = (1_000_000_000 * levels) // (1000 * levels + 20 * row["m"].as_py())
        self.value = np.repeat(queries.weights[self.term], self.held) * impact[level]
        # Postings are in the order of tf, so a term's last one has the highest impact.
        place, query = queries.asking(self.term)
        self.bounds = np.bincount(query, self.value[upto - 1][place], queries.count)

    def scores(self, queries: _Queries, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, score and document id of all matches of the ``wanted`` queries."""
        place, query = queries.asking(self.term)
        place, query = place[wanted[query]], query[wanted[query]]
        counts = self.held[place]
        upto, first = np.cumsum(counts), np.cumsum(self.held) - self.held
        posting = np.arange(counts.sum()) + np.repeat(first[place] - upto + counts, counts)
        # Sums stay far below 2**53, so doubles hold them exactly.
        cell = np.repeat(query, counts) * len(self.doc_ids) + self.document[posting]
        total = np.bincount(cell, self.value[posting], queries.count * len(self.doc_ids))
        hit = np.flatnonzero(total)
        query, document = np.divmod(hit, len(self.doc_ids))
        return query, total[hit].astype(np.int64), self.doc_ids[document]


def _searcher(queries: _Queries, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query = score = doc_id = np.zeros(0, np.int64)
        least = np.zeros(queries.count, np.int64)  # the k-th best score of each query so far
        for batch in _parts(batches):
            groups = [_Group({c: batch[c][i] for c in batch.schema.names}, queries) for i in range(batch.num_rows)]
            for group in sorted(groups, key=lambda g: -g.bounds.max(initial=0)):
                wanted = (group.bounds > 0) & (group.bounds >= least)
                if not wanted.any():
                    continue
                found = group.scores(queries, wanted)
                good = found[1] >= least[found[0]]
                query, score, doc_id = (np.concatenate([old, new[good]]) for old, new in zip((query, score, doc_id), found, strict=True))
                order = np.lexsort((doc_id, -score, query))
                query, score, doc_id = query[order], score[order], doc_id[order]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                full = rank == k - 1
                least[query[full]] = score[full]
                query, score, doc_id = query[rank < k], score[rank < k], doc_id[rank < k]
        yield pa.RecordBatch.from_pydict({"query": query, "doc_id": doc_id, "score": score})

    return run


def _collected(terms: DataFrame) -> tuple[_Queries, list]:
    """The queries of ``terms``, one row for each query and term, and their ids by number."""
    rows = terms.toArrow()
    ids = rows["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    words = rows["term"].combine_chunks().dictionary_encode()
    term, query = words.indices.to_numpy(), ids.indices.to_numpy().astype(np.int64)
    weights = np.zeros(len(words.dictionary), np.int64)
    weights[term] = rows["weight"].to_numpy()
    order = np.argsort(term, kind="stable")
    ends = np.cumsum(np.bincount(term, minlength=len(weights)))
    return _Queries(words.dictionary, weights, ends, query[order], len(ids.dictionary)), ids.dictionary.to_pylist()


def search(index: StratifiedIndex, queries: DataFrame, k: int = 50, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each query.

    The score sums, over the query's distinct terms, the term's rarity times its
    impact, in whole numbers; equal scores are ranked by ``doc_id``.  Only scores
    above 0 count.  Rows with an equal id, null ones too, are one query with the
    terms of all; queries without a term found have no row.
    """
    asked = queries.select(F.col(id_column).alias("item_id"), F.explode(terms_of(F.col(text_column).cast("string"))).alias("term")).distinct()
    asked = kept(asked, "query-terms")
    in_groups = index.parts.mapInArrow(_held, "term string, held bigint")
    found = in_groups.join(broadcast_if_small(asked.select("term").distinct()), "term").groupBy("term").agg(F.sum("held").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(index.documents) + 2) / (2 * F.col("df") + 1))).alias("weight")
    weighted = kept(asked.join(found, "term").select("item_id", "term", weight).where("weight > 0"), "weighted-terms")
    passes = -(-weighted.select("item_id").distinct().count() // QUERIES_AT_ONCE)
    results = []
    for n in range(max(1, passes)):
        some, ids = _collected(weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(max(1, passes))) == n))
        best = index.parts.mapInArrow(_searcher(some, k), "query bigint, doc_id bigint, score bigint")
        ranked = top_k_per_group(best, ["query"], k, [F.desc("score"), "doc_id"], salt_by="doc_id")
        names = queries.sparkSession.createDataFrame(list(enumerate(ids)), f"query bigint, item_id {weighted.schema['item_id'].dataType.simpleString()}")
        results.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)
