"""Link analysis on a directed graph of distinct ``(src, dst)`` text pairs.

PageRank and HITS follow the definitions this library promises, which
differ from the textbook ones on purpose:

* PageRank starts at 1.0 on every vertex with an out-link and updates
  ``r'(v) = (1 - d) + d * sum(r(u) / outdeg(u))`` over links ``u -> v``
  whose ``u`` holds a rank.  A vertex that receives nothing loses its rank
  (``keep_all`` keeps every vertex instead), and ranks are never
  normalised.
* HITS starts hubs at 1.0 on every vertex with an out-link; each round sums
  hubs into authorities and authorities back into hubs, rescaling each
  vector by ``x -> sqrt(x / sum(x^2))`` (``norm='l2'`` gives the textbook
  ``x / sqrt(sum(x^2))``).

Every update or half-round is checkpointed, so a hundred updates keep a
plan of one step and survive the loss of an executor.  The driver only ever
receives scalars (a total, a change, a norm).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.functions.numeric import order_key, safe_divide
from weftgraph.operators.ordering import dense_number
from weftgraph.operators.propagate import DEFAULT_SHARD_ROWS, EdgeSpread
from weftgraph.session import cut_lineage, cut_lineage_observed

DAMPING = 0.85
T = TypeVar("T")


# ------------------------------------------------------------------ structure


def vertices(links: DataFrame) -> DataFrame:
    """Distinct ids seen at either end of a link: ``id``."""
    return links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def vertex_count(links: DataFrame) -> DataFrame:
    """One row: ``n`` distinct ids at either end of a link."""
    return links.select(F.explode(F.array("src", "dst")).alias("id")).agg(
        F.count_distinct("id").alias("n")
    )


def adjacency(links: DataFrame, reverse: bool = False) -> DataFrame:
    """``id, neighbors, degree``: sorted distinct neighbours of each vertex.

    Out-neighbours by default, in-neighbours with ``reverse``.  The list of
    a vertex is one array value, so a hub's list is as long as its degree;
    :func:`adjacency_pairs` is the flat form for unbounded degrees.
    """
    key, other = ("dst", "src") if reverse else ("src", "dst")
    grouped = links.groupBy(F.col(key).alias("id")).agg(
        F.array_sort(F.collect_set(other)).alias("neighbors")
    )
    return grouped.select("id", "neighbors", F.size("neighbors").alias("degree"))


def adjacency_pairs(links: DataFrame, reverse: bool = False) -> DataFrame:
    """Flat adjacency: ``id, neighbor, degree``, one row per distinct link."""
    key, other = ("dst", "src") if reverse else ("src", "dst")
    pairs = links.select(F.col(key).alias("id"), F.col(other).alias("neighbor")).distinct()
    degree = pairs.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("degree"))
    return pairs.join(degree, "id")


# ------------------------------------------------------------------ PageRank


@dataclass
class LinkGraph:
    """A link graph laid out once for repeated PageRank and HITS steps.

    Build it with :func:`analysed`, which fixes the links and frees the layout.
    """

    links: DataFrame
    shard_rows: int = DEFAULT_SHARD_ROWS
    _forward: EdgeSpread | None = None
    _backward: EdgeSpread | None = None
    _vertices: DataFrame | None = None
    _numbers: DataFrame | None = None
    _numbered: LinkGraph | None = None

    @property
    def forward(self) -> EdgeSpread:
        """Edges from source to target; PageRank and HITS share them."""
        if self._forward is None:
            self._forward = EdgeSpread.build(self.links, "src", "dst", shard_rows=self.shard_rows)
        return self._forward

    @property
    def backward(self) -> EdgeSpread:
        if self._backward is None:
            self._backward = EdgeSpread.build(self.links, "dst", "src", shard_rows=self.shard_rows)
        return self._backward

    @property
    def vertices(self) -> DataFrame:
        if self._vertices is None:
            self._vertices = cut_lineage(vertices(self.links))
        return self._vertices

    def vertex_total(self) -> int:
        return self.vertices.count()

    @property
    def numbered(self) -> LinkGraph:
        """The same graph with a number for each id; :meth:`named` gives the ids back.

        Every step sends about one value per link, and numbers are shorter to
        send and quicker to match than text.  Numbering moves all links
        twice, so it pays for runs of many steps.
        """
        if self._numbered is None:
            self._numbers = cut_lineage(dense_number(vertices(self.links), ["id"], "no"))
            links = self.links
            for end in ("src", "dst"):
                links = links.join(self._numbers.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("no", end)
            self._numbered = LinkGraph(cut_lineage(links), self.shard_rows, _vertices=self._numbers.select(F.col("no").alias("id")))
        return self._numbered

    def named(self, scores: DataFrame) -> DataFrame:
        """``scores`` of :attr:`numbered` with the ids of this graph."""
        others = [c for c in scores.columns if c != "id"]
        return self._numbers.join(scores.withColumnRenamed("id", "no"), "no").select("id", *others)

    def release(self) -> None:
        """Drop the persisted edges; ranks and scores already computed stay."""
        for spread in (self._forward, self._backward):
            if spread is not None:
                spread.release()
        self._forward = self._backward = None
        if self._numbered is not None:
            self._numbered.release()

    # -------------------------------------------------------------- PageRank

    def initial_ranks(self, keep_all: bool = False) -> DataFrame:
        """1.0 on every source (every vertex with ``keep_all``)."""
        base = self.vertices if keep_all else self.links.select(F.col("src").alias("id")).distinct()
        return base.select("id", F.lit(1.0).alias("score"))

    def _updated(self, ranks: DataFrame, damping: float, keep_all: bool) -> DataFrame:
        sums = self.forward.send(ranks, "id", "score", shared=True)
        if keep_all:
            sums = self.vertices.join(sums, "id", "left")
            total = F.coalesce(F.col("total"), F.lit(0.0))
        else:
            total = F.col("total")
        base = round(1.0 - damping, 12)
        return sums.select("id", (F.lit(base) + F.lit(damping) * total).alias("score"))

    def update(self, ranks: DataFrame, damping: float = DAMPING, keep_all: bool = False) -> DataFrame:
        """One PageRank update, checkpointed."""
        return cut_lineage(self._updated(ranks, damping, keep_all))

    def update_with_total(self, ranks: DataFrame, damping: float = DAMPING) -> tuple[DataFrame, float]:
        """One update, checkpointed, and the new total rank from the same job."""
        new, seen = cut_lineage_observed(self._updated(ranks, damping, False), total=F.sum("score"))
        return new, float(seen["total"] or 0.0)

    def update_with_change(self, ranks: DataFrame, damping: float = DAMPING) -> tuple[DataFrame, float]:
        """One update, checkpointed, and the summed per-vertex change of rank
        (an absent rank counting 0), observed in the same job."""
        old = ranks.select("id", F.col("score").alias("_old"))
        both = self._updated(ranks, damping, False).join(old, "id", "full_outer").select(
            "id",
            "score",
            F.abs(F.coalesce("score", F.lit(0.0)) - F.coalesce("_old", F.lit(0.0))).alias("_d"),
        )
        cut, seen = cut_lineage_observed(both, change=F.sum("_d"))
        new = cut.where(F.col("score").isNotNull()).select("id", "score")
        return new, float(seen["change"] or 0.0)

    def pagerank(
        self,
        updates: int,
        damping: float = DAMPING,
        initial: DataFrame | None = None,
        keep_all: bool = False,
    ) -> DataFrame:
        """Ranks after exactly ``updates`` updates: ``id, score``."""
        ranks = self.initial_ranks(keep_all) if initial is None else initial.select("id", "score")
        for _ in range(updates):
            ranks = self.update(ranks, damping, keep_all)
        return ranks

    def pagerank_until(
        self,
        tolerance: float = 1e-3,
        max_updates: int = 100,
        damping: float = DAMPING,
        criterion: str = "total",
        snapshots: dict[int, DataFrame] | None = None,
    ) -> tuple[DataFrame, int]:
        """Ranks when the run stops, and the number of updates run.

        ``criterion='total'``: with S the total rank (first the number of
        sources) and P starting at 0, update while ``|S - P| > tolerance * N``
        and fewer than ``max_updates`` ran; N is the vertex count.
        ``criterion='l1'``: stop after the first update whose summed
        per-vertex change (an absent rank counting 0) is at most
        ``tolerance * N``, or after ``max_updates``.

        ``snapshots``, if given, receives the ranks after every update, keyed
        by update count, so a caller can reuse fixed-count rankings the run
        passes through instead of computing them again.
        """
        n = self.vertex_total()
        ranks = self.initial_ranks()
        done = 0
        if criterion == "total":
            current = float(ranks.count())
            previous = 0.0
            while abs(current - previous) > tolerance * n and done < max_updates:
                previous = current
                ranks, current = self.update_with_total(ranks, damping)
                done += 1
                if snapshots is not None:
                    snapshots[done] = ranks
        elif criterion == "l1":
            while done < max_updates:
                new, change = self.update_with_change(ranks, damping)
                done += 1
                if snapshots is not None:
                    snapshots[done] = new
                ranks = new
                if change <= tolerance * n:
                    break
        else:
            raise ValueError(f"unknown criterion {criterion!r}")
        return ranks, done

    # -------------------------------------------------------------- HITS

    def hits(self, rounds: int = 10, norm: str = "sqrt") -> DataFrame:
        """``id, hub, authority`` after ``rounds`` rounds, for every vertex.

        Vertices without out-links have a null hub and vertices without
        in-links a null authority.
        """
        if norm not in ("sqrt", "l2"):
            raise ValueError(f"unknown norm {norm!r}")
        hub = self.links.select(F.col("src").alias("id")).distinct().select(
            "id", F.lit(1.0).alias("x")
        )
        authority = None
        for _ in range(rounds):
            authority = _rescale(self.forward.send(hub, "id", "x"), norm)
            hub = _rescale(self.backward.send(authority, "id", "x"), norm)
        out = self.vertices.join(hub.withColumnRenamed("x", "hub"), "id", "left")
        if authority is not None:
            out = out.join(authority.withColumnRenamed("x", "authority"), "id", "left")
        else:
            out = out.withColumn("authority", F.lit(None).cast("double"))
        return cut_lineage(out.select("id", "hub", "authority"))


def analysed(links: DataFrame, use: Callable[[LinkGraph], T]) -> T:
    """``use(graph)`` on the links as they are now, with the laid-out edges freed after.

    The links are checkpointed, so a cached layout belongs to this call alone
    and a later call over a changed table never meets it.
    """
    graph = LinkGraph(cut_lineage(links))
    try:
        return use(graph)
    finally:
        graph.release()


def _rescale(vector: DataFrame, norm: str) -> DataFrame:
    """Checkpoint ``total`` and rescale it by its sum of squares into ``x``.

    The sum of squares is observed while the checkpoint is written.
    """
    cut, seen = cut_lineage_observed(vector, squares=F.sum(F.col("total") * F.col("total")))
    vector = cut
    s = F.lit(float(seen["squares"] or 0.0))
    if norm == "sqrt":
        x = F.sqrt(F.col("total") / s)
    else:
        x = F.col("total") / F.sqrt(s)
    return vector.select("id", x.alias("x"))


def score_delta(a: DataFrame, b: DataFrame) -> DataFrame:
    """``id, delta``: absolute score difference on ids ranked in both."""
    return (
        a.select("id", F.col("score").alias("_a"))
        .join(b.select("id", F.col("score").alias("_b")), "id")
        .select("id", F.abs(F.col("_a") - F.col("_b")).alias("delta"))
    )


def rank_correlation(first: DataFrame, second: DataFrame) -> DataFrame:
    """``pages, correlation``: Spearman's coefficient of two ``id, score`` tables.

    Only ids in both count.  Scores are ordered after rounding to 9 places,
    and equal ones share the mean of their positions.  The coefficient is null
    if a side has fewer than two different scores.  Pages are folded into one
    row per pair of scores first, so a score that many pages share costs no
    more than another.
    """
    both = cut_lineage(
        first.select("id", order_key("score").alias("a")).join(second.select("id", order_key("score").alias("b")), "id")
    )
    pages = both.count()
    folded = both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        numbered = dense_number(both.select(side, "id"), [side, "id"], "position")
        # Positions relative to their mean, which keeps the sums small.
        places = numbered.groupBy(side).agg((F.avg("position") - (pages - 1) / 2).alias(f"{side}_place"))
        folded = folded.join(places.hint("rebalance"), side)
    n, x, y = F.col("n"), F.col("a_place"), F.col("b_place")
    spread = F.sqrt(F.sum(n * x * x) * F.sum(n * y * y))
    return folded.agg(F.lit(pages).cast("bigint").alias("pages"), safe_divide(F.sum(n * x * y), spread).alias("correlation"))
