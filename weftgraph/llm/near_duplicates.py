"""Near-duplicate groups by ProbMinHash signatures, banding and exact checks.

Every shingle of a text draws Poisson arrivals at the rate of its count in the
text; each arrival falls into one of the signature's registers, which keep the
shingle that came first.  An arrival later than every register can change
nothing, so a shingle stops there.  Two registers agree with the probability
Jaccard similarity of the weighted shingles (Ertl, "ProbMinHash", 2020).  A text
that repeats shingles has a second signature in which each counts once, so texts
that differ in how often a line is repeated still meet.

Signatures are cut into bands, and texts with an equal band are candidates.
Equal texts are one node from the start.  In each bucket all nodes are compared
with one of them; in buckets whose nodes are still in different groups, the
groups are then compared with each other, block by block.  A link is an exact Jaccard similarity of the
shingle sets of at least the threshold; groups are the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftgraph.llm.storage import broadcast_if_small, kept
from weftgraph.llm.words import mix, shingle_hashes, word_hashes
from weftgraph.operators.components import connected_components
from weftgraph.session import cut_lineage

_STEP = np.uint64(0x9E3779B97F4A7C15)
_HASH_BITS = 44
#: Texts hashed at a time; with the text's number a shingle's hash fills 64 bits.
_TEXTS_AT_ONCE = 2048
#: Size of the blocks in which the nodes of a large bucket are compared.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 2_000_000


def weighted_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles, how often each occurs, and the text's number."""
    shingles, bounds = shingle_hashes(*word_hashes(texts), size)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    keys = np.sort((owner << np.uint64(_HASH_BITS)) | (shingles >> np.uint64(64 - _HASH_BITS)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return keys & np.uint64((1 << _HASH_BITS) - 1), counts, (keys >> np.uint64(_HASH_BITS)).astype(np.int64)


def signatures(shingles: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """The shingle that arrives first in each register, per text; 0 in texts without any."""
    arrived = np.full((texts, registers), np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    flat = arrived.reshape(-1)
    ids, rate, text, now = shingles, weights.astype(float), owner, np.zeros(len(shingles))
    draw = 0
    while len(ids):
        draw = (draw + int(_STEP)) % (1 << 64)
        random = mix(ids ^ np.uint64(draw))
        now = now - np.log(((random >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / rate
        slot = text * registers + (mix(random + _STEP) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(flat, slot, now)
        won = flat[slot] == now
        winner[slot[won]] = ids[won]
        present = text[np.concatenate([[True], text[1:] != text[:-1]])]
        last = np.repeat(arrived[present].max(axis=1), np.diff(np.append(np.searchsorted(text, present), len(text))))
        going = now < last
        ids, rate, text, now = ids[going], rate[going], text[going], now[going]
    return winner.reshape(texts, registers)


def band_keys(texts: pa.Array, size: int, bands: int, rows: int) -> pa.ListArray:
    """A key for each band of each text's signatures; equal keys of the two signatures are given once."""
    shingles, counts, owner = weighted_shingles(texts, size)
    repeating = np.unique(owner[counts > 1])
    again = np.isin(owner, repeating)
    once = signatures(shingles[again], np.ones(int(again.sum())), np.searchsorted(repeating, owner[again]), len(repeating), bands * rows)
    signed = np.concatenate([signatures(shingles, counts, owner, len(texts), bands * rows), once]).reshape(-1, bands, rows)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), signed.shape[:2])
    for k in range(rows):
        key = mix(key * _STEP + signed[:, :, k])
    text = np.repeat(np.concatenate([np.arange(len(texts)), repeating]), bands)
    new = np.concatenate([np.ones(len(texts) * bands, bool), (key[len(texts) :] != key[repeating]).reshape(-1)])
    key, text = key.reshape(-1)[new], text[new]
    order = np.argsort(text, kind="stable")
    ends = np.searchsorted(text[order], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(key[order].view(np.int64)))


def _bands(bands: int, rows: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                keys = band_keys(part["text"], size, bands, rows)
                yield pa.RecordBatch.from_arrays([part["id"], part["node"], keys], ["id", "node", "bands"])

    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                shingles, _, owner = weighted_shingles(part["text"], size)
                ends = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(ends, pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part["node"], sets], ["node", "shingles"])

    return run


def _sets(needed: DataFrame, texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node, shingles`` of the distinct nodes of ``needed``."""
    # One text per node: that of the row which stands for it.
    chosen = nodes.join(needed.distinct(), "node", "left_semi").select("node", F.col("id").alias("first_id"))
    chosen = broadcast_if_small(kept(chosen, "compared-texts"))
    one = texts.join(chosen, "node").where(F.col("id").eqNullSafe(F.col("first_id"))).select("node", "text")
    return kept(one.mapInArrow(_shingle_sets(size), "node binary, shingles array<bigint>"), "shingle-sets")


def _links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets are similar enough, checked exactly."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return cut_lineage(both.where(shared >= F.lit(threshold) * union).select("a", "b").distinct())


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many shingles each two of the sets share, as a matrix."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(column, minlength=len(values)) > 1
    column, row = (np.cumsum(common) - 1)[column[common[column]]], row[common[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), columns):
        lo, hi = np.searchsorted(column, (start, start + columns))
        part = np.zeros((len(sets), columns), np.float32)
        part[row[lo:hi], column[lo:hi] - start] = 1
        total += part @ part.T
    return total


def _connecting_links(threshold: float):
    """Compares all texts of a block, and returns only as many links as connect them."""

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        nodes, sets = block["node"].to_pylist(), [np.asarray(s.values) for s in block["shingles"]]
        size = np.array([len(s) for s in sets])
        shared = shared_counts(sets)
        similar = shared >= threshold * (size[:, None] + size[None] - shared)
        unseen, links = np.ones(len(nodes), bool), []
        for root in range(len(nodes)):
            reached = [root] if unseen[root] else []
            unseen[root] = False
            while reached:
                at = reached.pop()
                new = np.flatnonzero(similar[at] & unseen)
                unseen[new] = False
                links += [(nodes[at], nodes[k]) for k in new]
                reached.extend(new)
        columns = zip(*links, strict=True) if links else ([], [])
        return pa.table([pa.array(c, pa.binary()) for c in columns], ["a", "b"])

    return run


def meeting_blocks(texts: DataFrame) -> DataFrame:
    """``band, i, j, node``: the texts of each bucket in blocks, where blocks ``i`` and ``j`` are to be compared.

    ``texts`` has ``band, node, component, size``.  A component too large for a
    block has blocks of its own, and these never meet, as its texts are linked
    already.  All other texts of the bucket share blocks, and every two of these
    meet.  So a few strangers among many near copies cost one pass over the copies.
    """
    def blocks() -> Column:
        return F.ceil(F.greatest(F.sum("n") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")

    counts = kept(texts.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")), "bucket-components")
    large = counts.groupBy("band", F.col("component").alias("team")).agg(blocks()).where("blocks > 1")
    large = kept(large, "large-components")
    # The team of all small components has no name.
    small = counts.join(large.withColumnRenamed("team", "component"), ["band", "component"], "left_anti")
    teams = large.unionByName(small.groupBy("band").agg(blocks()).withColumn("team", F.lit(None).cast("binary")))
    in_band = Window.partitionBy("band")
    last = F.sum("blocks").over(in_band.orderBy(F.col("team").asc_nulls_first()))
    teams = teams.select("band", "team", "blocks", (last - F.col("blocks")).cast("int").alias("first"), F.sum("blocks").over(in_band).cast("int").alias("all"))
    teams = broadcast_if_small(kept(teams, "bucket-blocks"))

    named = large.select("band", F.col("team").alias("component"), F.col("team"))
    dealt = texts.join(broadcast_if_small(named), ["band", "component"], "left").alias("t").join(
        teams.alias("b"), (F.col("t.band") == F.col("b.band")) & F.col("t.team").eqNullSafe(F.col("b.team"))
    )
    own = F.col("first") + F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = dealt.select("t.band", "node", own.alias("own"), "first", "blocks", "all", F.col("t.team").isNull().alias("mixed"))
    others = F.when(F.col("all") == 1, F.array(F.lit(0))).otherwise(
        F.filter(
            F.sequence(F.lit(0), F.col("all") - 1),
            lambda k: (k != F.col("own")) & (F.col("mixed") | (k < F.col("first")) | (k >= F.col("first") + F.col("blocks"))),
        )
    )
    met = dealt.select("band", "node", "own", F.explode(others).alias("other"))
    return met.select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node")


def _links_in_blocks(buckets: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links that connect the similar nodes of each bucket of ``band, node, component``.

    No task holds more than two blocks, and no pair is written as a row.
    """
    sized = kept(buckets.join(sets.select("node", F.size("shingles").alias("size")), "node"), "mixed-buckets")
    found = meeting_blocks(sized).join(sets, "node").groupBy("band", "i", "j").applyInArrow(_connecting_links(threshold), "a binary, b binary")
    return cut_lineage(found.distinct())


def _has_words(column: str) -> Column:
    return F.coalesce(F.col(column).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def _groups(docs: DataFrame, threshold: float, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """``node, component, group_id`` for every text of ``id, text`` in a group of several rows."""
    texts = docs.where(_has_words("text")).withColumn("node", F.unhex(F.md5("text")))
    id_type = docs.schema["id"].dataType.simpleString()
    signed = texts.mapInArrow(_bands(bands, rows, shingle_words), f"id {id_type}, node binary, bands array<bigint>")
    nodes = cut_lineage(signed.groupBy("node", "bands").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")))

    members = nodes.select("node", F.explode("bands").alias("band"))
    leaders = cut_lineage(
        members.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a != z").select("band", "a")
    )
    shared = cut_lineage(members.join(leaders, "band"))
    tried = cut_lineage(shared.where("node != a").select("a", F.col("node").alias("b")).distinct())
    sets = _sets(tried.select(F.explode(F.array("a", "b")).alias("node")), texts, nodes, shingle_words)
    links = _links(tried, sets, threshold)
    groups = connected_components(links, "a", "b")

    # Buckets whose nodes, the leader apart, are not all in one group by now.
    placed = shared.where("node != a").join(groups.withColumnRenamed("id", "node"), "node", "left")
    placed = cut_lineage(placed.select("band", "node", F.coalesce("component", "node").alias("component")))
    mixed = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    rest = placed.join(mixed.where("least != most").select("band"), "band", "left_semi")
    more = _links_in_blocks(rest, sets, threshold)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), "a", "b")

    grouped = nodes.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "node", "id", "n", F.coalesce("component", "node").alias("component")
    )
    firsts = grouped.groupBy("component").agg(F.min("id").alias("group_id"), F.sum("n").alias("size")).where("size > 1")
    return kept(grouped.join(firsts, "component").select("node", "component", "group_id"), "near-duplicates")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 24,
    rows: int = 5,
) -> DataFrame:
    """``id_column, group_id`` for every row: rows of a group have near-equal texts.

    ``group_id`` is the smallest id of the group.  At a similarity of 0.8 a
    pair shares no band with a chance below 1 in 10,000.  Equal texts are in
    one group.  A null text, or one without words, is similar to nothing: the
    row's group is its own id.  A text shorter than a shingle counts as one
    shingle.  Repeated rows come back as often as they came in; a null id
    gives a null group only where no other id is in the group.  Other columns
    are not read.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    named = broadcast_if_small(_groups(docs, threshold, shingle_words, bands, rows))
    keyed = docs.select("id", F.when(_has_words("text"), F.unhex(F.md5("text"))).alias("node"))
    return keyed.join(named, "node", "left").select(F.col("id").alias(id_column), F.coalesce("group_id", "id").alias("group_id"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with one left of each near-duplicate group: that with the smallest id.

    Takes the options of :func:`near_duplicate_groups`.  Texts without words
    all stay.
    """
    options = {"threshold": 0.8, "shingle_words": 5, "bands": 24, "rows": 5} | options
    nested = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    named = broadcast_if_small(_groups(nested.select("id", "text"), **options))
    placed = nested.withColumn("node", F.when(_has_words("text"), F.unhex(F.md5("text")))).join(named, "node", "left")
    alone = placed.where("component is null").select("row.*")
    first = placed.where(F.col("component").isNotNull() & F.col("id").eqNullSafe(F.col("group_id")))
    return alone.unionByName(first.dropDuplicates(["component"]).select("row.*"))
