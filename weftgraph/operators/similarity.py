"""Pairwise similarity of weighted term vectors (topics).

A topic is the pair ``(topic_id, period)``; its vector is the bag of its
counted rows (rows with a non-null weight; repeated rows all count).  Two
topics are compared over their *matched row pairs*: each pair of a row of A
and a row of B with the same ``term_id``.

Every similarity here is a sum over matched row pairs.  Such a sum factors
per shared term: for a term with rows a_1..a_n in A and b_1..b_m in B,

    sum over the n*m pairs of f(a) * g(b) = (sum_i f(a_i)) * (sum_j g(b_j)).

So the rows are first folded into one *cell* per (topic, term) carrying the
few per-term sums the measures need, and the self-join on ``term_id`` runs
once over cells instead of raw rows: repeated rows no longer multiply the
join, and every measure comes out of the same join.

The matched cells far outnumber everything else: their number grows with the
square of the topics that share a term.  Where no condition narrows the pairs,
they never move between tasks.  Topics are dealt to blocks, every two blocks
meet in one task, and that task matches and sums their cells; each pair is
summed once and mirrored afterwards.  Only the cells move, at most once per
block: a term's cells are brought together first, so they travel as plain
lists, and only to those blocks where the term has a partner for them.

With a condition, cells are joined by term.  A term held by very many topics
would put all of its pairs in one task, and their number is the square of its cells.  The cells of such a hot term (more
than ``split_rows``) are cut into parts on both sides, and every two parts
meet in a block of their own, so a block makes about ``split_rows`` squared
pairs whatever the term.  The hot-term list has at most ``cells /
split_rows`` rows; adaptive execution broadcasts it once its measured size
is under the broadcast threshold and shuffles it otherwise.

Pairs that share no term produce no row: the full topic-by-topic product is
never built.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.functions.numeric import safe_divide
from weftgraph.functions.time import four_digit_year
from weftgraph.operators.ordering import dense_number
from weftgraph.session import written

TOPIC = ["topic_id", "period"]
PAIR = ["topic_id", "period", "topic_id2", "period2"]

# Measures of :func:`similarity_matrix`, by name.
MEASURES = ("cosine", "cosine_full", "bhattacharyya", "kl")

_CELL_SUMS = ("n", "w", "w2", "rw", "wlnw", "lnw", "zeros")

# The sums of :func:`pair_sums` that each measure needs.
_SUMS_OF = {
    "cosine": ("dot", "sq_a", "sq_b"),
    "cosine_full": ("dot",),
    "bhattacharyya": ("root_dot",),
    "kl": ("kl_sum", "kl_back", "zero_pairs"),
}

# The columns of a cell, on either side, that each sum needs.
_CELLS_OF = {
    "dot": ("w",),
    "sq_a": ("n", "w2"),
    "sq_b": ("n", "w2"),
    "root_dot": ("rw",),
    "kl_sum": ("n", "w", "wlnw", "lnw"),
    "kl_back": ("n", "w", "wlnw", "lnw"),
    "zero_pairs": ("n", "zeros"),
}

# Topic numbers stay below this, so two of them fit in one whole number.
_NUMBERS = 1 << 31

# Cells of one term on each side of a block: a block makes about 9 million pairs.
DEFAULT_SPLIT_ROWS = 3_000

# Topics in a block at most: two blocks have about 2 million pairs, which one task can sum in memory.
BLOCK_TOPICS = 1_500

# An extra join condition over the two sides of a term join.
Condition = Callable[[DataFrame, DataFrame], Column]


def counted_rows(topic_terms: DataFrame) -> DataFrame:
    """The rows that count toward a topic: those with a weight."""
    return topic_terms.where(F.col("weight").isNotNull())


def topic_cells(topic_terms: DataFrame) -> DataFrame:
    """One row per (topic, term) with the per-term sums of its counted rows.

    ``n`` rows, ``w`` sum of weights, ``w2`` sum of squared weights, ``rw``
    sum of square roots, ``wlnw`` sum of w*ln(w) and ``lnw`` sum of ln(w)
    over non-zero weights, ``zeros`` number of rows with weight 0.
    """
    w = F.col("weight")
    nonzero = w != 0
    return (
        counted_rows(topic_terms)
        .groupBy("topic_id", "period", "term_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(w).alias("w"),
            F.sum(w * w).alias("w2"),
            F.sum(F.sqrt(w)).alias("rw"),
            F.sum(F.when(nonzero, w * F.log(w)).otherwise(F.lit(0.0))).alias("wlnw"),
            F.sum(F.when(nonzero, F.log(w)).otherwise(F.lit(0.0))).alias("lnw"),
            F.sum(F.when(nonzero, 0).otherwise(1)).alias("zeros"),
        )
    )


def topic_totals(topic_terms: DataFrame) -> DataFrame:
    """Per topic: ``total`` weight and ``total2`` squared weight of counted rows."""
    w = F.col("weight")
    return (
        counted_rows(topic_terms)
        .groupBy(*TOPIC)
        .agg(F.sum(w).alias("total"), F.sum(w * w).alias("total2"))
    )


def numbered_topics(topic_terms: DataFrame) -> DataFrame:
    """``no, topic_id, period, total, total2``: topics with a counted row, numbered from 0."""
    return written(dense_number(topic_totals(topic_terms), TOPIC, "no"), None, "topics")


def _side(cells: DataFrame, side: str, columns: Sequence[str], with_year: bool) -> DataFrame:
    suffix = "" if side == "a" else "2"
    cols = [
        F.col("topic_id").alias("topic_id" + suffix),
        F.col("period").alias("period" + suffix),
        F.col("no").alias(f"{side}_no"),
        F.col("term_id").alias(f"{side}_term"),
    ]
    cols += [F.col(c).alias(f"{side}_{c}") for c in columns]
    if with_year:
        cols.append(four_digit_year("period").alias(f"{side}_year"))
    out = cells.select(*cols)
    return out.where(F.col(f"{side}_year").isNotNull()) if with_year else out


def salted_term_join(
    left: DataFrame,
    right: DataFrame,
    left_term: str,
    right_term: str,
    condition: Condition | None = None,
    split_rows: int = DEFAULT_SPLIT_ROWS,
    spread_by: tuple[Sequence[str], Sequence[str]] | None = None,
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on equal terms, hot terms in blocks.

    ``condition`` is an extra join condition over both sides.  The result is
    the plain join's, row for row; see :func:`term_blocks` for the rest.
    """
    a, b = term_blocks(left, right, left_term, right_term, split_rows, spread_by)
    cond = (
        (a[left_term] == b[right_term])
        & (a["_a_part"] == b["_in_a_part"])
        & (a["_in_b_part"] == b["_b_part"])
    )
    if condition is not None:
        cond = cond & condition(a, b)
    return a.join(b, cond).drop("_a_part", "_in_b_part", "_b_part", "_in_a_part")


def term_blocks(
    left: DataFrame,
    right: DataFrame,
    left_term: str,
    right_term: str,
    split_rows: int = DEFAULT_SPLIT_ROWS,
    spread_by: tuple[Sequence[str], Sequence[str]] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on terms, with the rows of hot terms dealt to blocks.

    A term with more than ``split_rows`` rows on the left is cut into parts of
    about that size on both sides, by a hash of the ``spread_by`` columns
    (default: the whole row).  Each part is copied once per part of the other
    side, so every two parts meet in exactly one block: left ``_a_part,
    _in_b_part`` equal to right ``_in_a_part, _b_part``.
    """
    parts = (
        left.groupBy(F.col(left_term).alias("_term"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > split_rows)
        .select("_term", F.ceil(F.col("_n") / F.lit(split_rows)).cast("int").alias("_k"))
    )

    def dealt(side: DataFrame, term: str, spread: Sequence[str], own: str, other: str) -> DataFrame:
        hot = parts.select(F.col("_term").alias("_hot"), F.col("_k").alias("_parts"))
        k = F.coalesce("_parts", F.lit(1))
        return side.join(hot, side[term] == hot["_hot"], "left").select(
            *[side[c] for c in side.columns],
            F.pmod(F.xxhash64(*[side[c] for c in spread]), k).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), k - 1)).alias(other),
        )

    by_left, by_right = spread_by or (left.columns, right.columns)
    return (
        dealt(left, left_term, by_left, "_a_part", "_in_b_part"),
        dealt(right, right_term, by_right, "_b_part", "_in_a_part"),
    )


def matched_in_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """``block, a, b``: every ``a`` with every ``b`` of the same block and term.

    ``rows`` has ``block`` (below ``blocks``), ``term`` and the structs ``a`` and
    ``b``, of which one may be null.  All of a block is in one task, also for
    aggregations by ``block`` and more that follow.
    """
    met = rows.repartitionById(blocks, F.col("block")).groupBy("block", "term").agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b"))
    return met.select("block", F.explode("a").alias("a"), "b").select("block", "a", F.explode("b").alias("b"))


def _topic_blocks(topics: int, block_topics: int) -> int:
    """Number of blocks: few, as each gets a copy of the cells, but enough pairs of blocks to keep a cluster busy."""
    return max(math.ceil(topics / block_topics), min(5, math.ceil(topics / 100)), 1)


def _cells_by_term(cells: DataFrame, topics: int, blocks: int, columns: Sequence[str]) -> DataFrame:
    """``parts``: per term, a list of ``own``, a block of topics, and its cells as one list per column.

    A term has at most one cell per topic, so its lists stay small however often it occurs.
    """
    own = F.expr(f"CAST(no DIV {max(math.ceil(topics / blocks), 1)} AS int)").alias("own")
    cell = F.struct(F.col("no").cast("int").alias("no"), *columns).alias("cell")
    listed = cells.select("term_id", own, cell).repartition("term_id").groupBy("term_id", "own").agg(F.collect_list("cell").alias("cells"))
    part = F.struct("own", *[F.col(f"cells.{name}").alias(name) for name in ("no", *columns)])
    return listed.groupBy("term_id").agg(F.collect_list(part).alias("parts")).select("parts")


def _matched_topics(by_term: DataFrame, blocks: int, columns: Sequence[str]) -> DataFrame:
    """``block`` and the cells ``a_*`` and ``b_*`` that share a term, for every two topics with ``a_no <= b_no``."""
    names = ("no", *columns)
    sides = by_term.select(F.explode("parts").alias("a"), "parts").select("a", F.explode("parts").alias("b")).where("a.own <= b.own")
    block = F.expr("CAST(b.own * (b.own + 1) / 2 AS int) + a.own").alias("block")
    met = sides.select(block, *[F.struct(*[f"{side}.{name}" for name in names]).alias(side) for side in ("a", "b")])
    met = met.repartitionById(blocks * (blocks + 1) // 2, F.col("block"))
    a, b = (F.arrays_zip(*[F.col(f"{side}.{name}").alias(name) for name in names]) for side in ("a", "b"))
    matched = met.select("block", F.explode(a).alias("a"), b.alias("b")).select("block", "a", F.explode("b").alias("b")).where("a.no <= b.no")
    return matched.select("block", *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("a", "b") for name in names])


def pair_sums(
    topic_terms: DataFrame,
    topics: DataFrame,
    measures: Sequence[str] = MEASURES,
    period_gap: int | None = None,
    split_rows: int = DEFAULT_SPLIT_ROWS,
    condition: Condition | None = None,
) -> DataFrame:
    """``a_no, b_no`` of every ordered topic pair sharing a term, and the sums behind ``measures``.

    ``dot`` = sum(ab), ``sq_a`` = sum(a^2) and ``sq_b`` = sum(b^2) over
    matched row pairs, ``root_dot`` = sum(sqrt(a) sqrt(b)), ``kl_sum`` =
    sum(a ln a - a ln b), ``zero_pairs`` = matched pairs with a zero weight.
    ``topics`` comes from :func:`numbered_topics`.
    """
    numbers = topics.select("no", *[F.col(k).alias("_" + k) for k in TOPIC])
    same = F.col("topic_id").eqNullSafe(F.col("_topic_id")) & F.col("period").eqNullSafe(F.col("_period"))
    names = sorted({name for m in measures for name in _SUMS_OF[m]})
    columns = sorted({column for name in names for column in _CELLS_OF[name]})
    cells = topic_cells(topic_terms).join(numbers, same).select("no", *TOPIC, "term_id", *columns)
    with_year = period_gap is not None
    mirrored = not with_year and condition is None
    if with_year:
        def condition(left, right):
            return right["b_year"] == left["a_year"] + F.lit(period_gap)
    c = F.col
    sums = {
        "dot": c("a_w") * c("b_w"),
        "sq_a": c("a_w2") * c("b_n"),
        "sq_b": c("a_n") * c("b_w2"),
        "root_dot": c("a_rw") * c("b_rw"),
        "kl_sum": c("a_wlnw") * c("b_n") - c("a_w") * c("b_lnw"),
        "kl_back": c("b_wlnw") * c("a_n") - c("b_w") * c("a_lnw"),
        "zero_pairs": c("a_zeros") * c("b_n") + c("a_n") * c("b_zeros"),
    }
    pair = (c("a_no").cast("bigint") * F.lit(_NUMBERS) + c("b_no")).alias("pair")
    if mirrored:
        count = topics.count()
        blocks = _topic_blocks(count, min(split_rows, BLOCK_TOPICS))
        by_term = written(_cells_by_term(cells, count, blocks, columns), None, "topic-cells")
        matched, keys = _matched_topics(by_term, blocks, columns), ["block", "pair"]
    else:
        cells = written(cells, None, "topic-cells")
        sides = (_side(cells, side, columns, with_year) for side in ("a", "b"))
        matched, keys = salted_term_join(*sides, "a_term", "b_term", condition, split_rows, (["a_no"], ["b_no"])), ["pair"]
    summed = matched.select(*keys[:-1], pair, *[sums[name].alias(name) for name in names]).groupBy(*keys).agg(*[F.sum(name).alias(name) for name in names])
    first, second = F.expr(f"pair div {_NUMBERS}"), c("pair") % _NUMBERS
    one_way = F.struct(first.alias("a_no"), second.alias("b_no"), *names)
    if not mirrored:
        return summed.select(one_way.alias("p")).select("p.*")
    swapped = {"kl_sum": "kl_back", "kl_back": "kl_sum"}
    other_way = F.struct(second.alias("a_no"), first.alias("b_no"), *[c(swapped.get(name, name)).alias(name) for name in names])
    both = F.when(first == second, F.array(one_way)).otherwise(F.array(one_way, other_way))
    return summed.select(F.explode(both).alias("p")).select("p.*")


def similarity_matrix(
    topic_terms: DataFrame,
    measures: Sequence[str] = MEASURES,
    period_gap: int | None = None,
    split_rows: int = DEFAULT_SPLIT_ROWS,
    condition: Condition | None = None,
) -> DataFrame:
    """Similarity of every ordered topic pair that shares a term.

    Columns: ``topic_id, period, topic_id2, period2`` and one column per
    requested measure:

    * ``cosine``: sum(ab) / sqrt(sum(a^2) sum(b^2)), all three sums over the
      matched row pairs, so the norms cover shared terms only;
    * ``cosine_full``: the same numerator over whole-vector norms;
    * ``bhattacharyya``: sum of sqrt(p_a p_b) with p = weight / topic total;
    * ``kl``: sum of a ln(a / b) on raw weights, null when a matched pair has
      a zero weight.

    Any zero denominator gives null.  With ``period_gap``, B must lie exactly
    that many years after A (periods of exactly four digits only), and the
    year is part of the join key, so only those pairs are ever built.
    Otherwise ``condition`` may narrow the pairs in the same way: it takes
    both sides of the join, with the columns ``topic_id, period`` on the first
    and ``topic_id2, period2`` on the second.
    """
    unknown = set(measures) - set(MEASURES)
    if unknown:
        raise ValueError(f"unknown similarity measures: {sorted(unknown)}")
    topics = numbered_topics(topic_terms)
    c = F.col
    ta = topics.select(c("no").alias("a_no"), *TOPIC, c("total").alias("a_total"), c("total2").alias("a_total2"))
    tb = topics.select(
        c("no").alias("b_no"),
        c("topic_id").alias("topic_id2"),
        c("period").alias("period2"),
        c("total").alias("b_total"),
        c("total2").alias("b_total2"),
    )
    pairs = pair_sums(topic_terms, topics, measures, period_gap, split_rows, condition)
    pairs = pairs.join(ta, "a_no").join(tb, "b_no")
    out = [c(k) for k in PAIR]
    for m in measures:
        if m == "cosine":
            expr = safe_divide(c("dot"), F.sqrt(c("sq_a") * c("sq_b")))
        elif m == "cosine_full":
            expr = safe_divide(c("dot"), F.sqrt(c("a_total2") * c("b_total2")))
        elif m == "bhattacharyya":
            # sqrt(p_a p_b) = sqrt(a) sqrt(b) / sqrt(total_a total_b); p is
            # null (and so is the sum) when a topic total is zero.
            expr = F.when(
                (c("a_total") != 0) & (c("b_total") != 0),
                c("root_dot") / F.sqrt(c("a_total") * c("b_total")),
            )
        else:
            expr = F.when(c("zero_pairs") == 0, c("kl_sum"))
        out.append(expr.alias(m))
    return pairs.select(*out)


def shared_terms(topic_terms: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """One row per matched row pair: both topics, the term and both weights.

    This is the raw form of the matrix join, one row per pair of rows, so
    repeated rows multiply here by design; hot terms are salted as above.
    """
    rows = counted_rows(topic_terms)
    a = rows.select("topic_id", "period", "term_id", "weight")
    b = rows.select(
        F.col("topic_id").alias("topic_id2"),
        F.col("period").alias("period2"),
        F.col("term_id").alias("term_id2"),
        F.col("weight").alias("weight2"),
    )
    return salted_term_join(a, b, "term_id", "term_id2", split_rows=split_rows).select(
        *PAIR, "term_id", "weight", "weight2"
    )


def normalize(topic_terms: DataFrame) -> DataFrame:
    """Each counted row with ``p`` = weight / its topic's total (null if 0).

    The topic totals come from a partially aggregated ``groupBy`` joined
    back, not from a window, so a large topic is never sorted in one task.
    """
    totals = topic_totals(topic_terms).select(*TOPIC, "total")
    return counted_rows(topic_terms).join(totals, TOPIC).select(
        "period", "term_id", "topic_id", safe_divide(F.col("weight"), F.col("total")).alias("p")
    )
