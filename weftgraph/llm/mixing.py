"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of the budget by its weight, at most ``max_epochs``
times its own size; what a source cannot use goes to the others.  A source
then gives complete epochs, and the rest of its target is a sample in which
documents of higher quality come sooner: every document draws an exponential
key divided by its quality weight, and the smallest keys are taken until their
sizes reach the target (Efraimidis and Spirakis, 2006).  Keys depend on the
rows alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftgraph.llm.storage import broadcast_if_small, kept
from weftgraph.operators.ordering import dense_number

#: Keys are first summed in this many ranges per source; only one of them is sorted.
KEY_RANGES = 1 << 14


def word_count(text: Column) -> Column:
    """Runs of characters other than white space of ASCII; 0 for null."""
    trimmed = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(trimmed, F.lit(0)).cast("bigint")


def plainness(text: Column) -> Column:
    """A quality weight from 0.1 to 1 that falls with the share of markup symbols."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.coalesce(1 - 0.9 * F.least(F.lit(1.0), 8 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` per source.

    Sources in ascending order, null last, take the weights in turn.  A source
    whose share exceeds ``max_epochs`` times its size stops there, and the
    excess goes to the others by weight until none is above.
    """
    ordered = dense_number(sizes, [F.col("source").asc_nulls_last()], "number")
    cycle = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights)).cast("int"))
    capped = kept(ordered.select("source", "source_size", cycle.alias("weight")), "source-weights")
    cap = F.col("source_size") * max_epochs
    budget = (capped.agg(F.sum("source_size")).first()[0] or 0) * share
    # Words per unit of weight; it only grows, and settles when no more sources are full.
    level, full = 0.0, -1
    while True:
        at_cap = cap <= level * F.col("weight")
        row = capped.agg(
            F.count(F.when(at_cap, 1)).alias("full"),
            F.coalesce(F.sum(F.when(at_cap, cap)), F.lit(0.0)).alias("used"),
            F.sum(F.when(~at_cap, F.col("weight"))).alias("weight"),
        ).first()
        if row["full"] == full or not row["weight"]:
            break
        full, level = row["full"], (budget - row["used"]) / row["weight"]
    return capped.select("source", "source_size", F.least(cap, level * F.col("weight")).alias("target"))


def _draws(doc_id: Column, text: Column, source: Column, seed: int) -> list[Column]:
    """``source, size, key, range`` of a document; the range is the key's place in order, in steps."""
    # A hash in (0, 1), then an exponential key whose rate is the quality weight.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) + 0.5) / float(1 << 53)
    key = -F.log(uniform) / plainness(text)
    return [source.alias("source"), word_count(text).alias("size"), key.alias("key")]


def _ranged(df: DataFrame) -> DataFrame:
    return df.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES).cast("int"))


def _plan(sized: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Per source: its target, its complete epochs, and where the sample ends."""
    same = F.col("r.source").eqNullSafe(F.col("t.source"))
    ranges = kept(sized.groupBy("source", "range").agg(F.sum("size").alias("size")), "key-ranges")
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs
    )
    targets = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    )
    targets = kept(targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "source-targets")

    # The range in which each source's sample ends, and what earlier ranges give.
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    summed = ranges.select("source", "range", (upto - F.col("size")).alias("before"), upto.alias("after"))
    last = summed.alias("r").join(targets.alias("t"), same).where("rest > 0 and before <= rest and rest < after")
    last = broadcast_if_small(kept(last.select("r.source", "range", "before", "rest"), "last-ranges"))
    ending = sized.alias("r").join(last.alias("t"), same & (F.col("r.range") == F.col("t.range")))
    by_key = Window.partitionBy("source").orderBy("key")
    cut = (
        ending.select("r.source", "key", "size", "before", "rest")
        .withColumn("sum", F.sum("size").over(by_key))
        .where(F.col("before") + F.col("sum") - F.col("size") / 2 <= F.col("rest"))
        .groupBy("source").agg(F.max("key").alias("last_key"))
    )
    plan = targets.alias("t").join(last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
    plan = plan.select("t.source", "source_size", "target", "epochs", "range")
    plan = plan.alias("t").join(cut.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
    return kept(plan.select("t.source", "source_size", "target", "epochs", "range", "last_key"), "mixing-plan")


def _copies(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """``drawn`` with its source's plan and ``copies``, how often each document is taken."""
    sampled = (F.col("r.range") < F.col("t.range")) | (F.col("key") <= F.col("last_key"))
    joined = drawn.alias("r").join(broadcast_if_small(plan).alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    return joined.select("r.*", "source_size", "target", (F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("int")).alias("copies"))


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``size`` is the number of words and ``copies`` how often the mix takes the
    document: its source's complete epochs, and one more if it is in the
    sample.  The sample ends with the document whose middle word passes the
    target.  Null ids, texts and sources are kept (a null text has size 0);
    rows equal in id and text draw the same key and are taken together.
    """
    drawn = docs.select("doc_id", *_draws(F.col("doc_id"), F.col("text").cast("string"), F.col("source"), seed))
    sized = kept(_ranged(drawn), "sized-documents")
    chosen = _copies(sized, _plan(sized, weights, share, max_epochs))
    return chosen.select("doc_id", "source", "size", "source_size", "target", "copies")


def mixture(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 0
) -> DataFrame:
    """The mix itself: each row of ``docs``, unchanged, as often as :func:`mixed_documents` takes it."""
    draws = _draws(F.col("doc_id"), F.col("text").cast("string"), F.col("source"), seed)
    sized = kept(_ranged(docs.select(*draws)), "sized-documents")
    nested = _ranged(docs.select(F.struct("*").alias("row"), *draws))
    taken = _copies(nested, _plan(sized, weights, share, max_epochs)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")
