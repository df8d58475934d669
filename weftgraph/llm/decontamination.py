"""Benchmark passages in documents, found by spaced seeds.

A seed is a window of words in which a fixed mask ignores some positions, so a
changed word there does not hide the passage.  The seeds of all documents are
joined with those of the benchmark, and each hit is checked on the words
themselves: aligned at the hit, some stretch of words must agree almost
everywhere.  Only built-in Spark functions run on the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.storage import broadcast_if_small, kept

#: Masks of equal length; words under a 0 are ignored.  Wherever up to 3 of 12
#: words in a row differ, or 2 of 10 or 11, one of the masks fits between them.
MASKS = ("1110010100", "1001100101", "0101001110", "1000011011", "0110100011", "0011111000")
#: Items of fewer words are ordinary phrases, which any text may hold.
LEAST_INSIDE = 8


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; the first may be empty."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blanks(n: int) -> Column:
    return F.array_repeat(F.lit(""), n)


def _placed_seeds(df: DataFrame, masks: Sequence[str], key: str, at: str) -> DataFrame:
    """``key, at, seed`` with a row for each window and mask; ``df`` has ``key, words``.

    The words are hashed once; copies of that array, each shifted to one
    position of the window, are zipped and exploded, so that the seeds
    themselves are hashed in generated code.
    """
    cared = sorted({k for mask in masks for k, c in enumerate(mask) if c == "1"})
    windows = F.greatest(F.size("hashes") - len(masks[0]) + 1, F.lit(0))
    zipped = F.arrays_zip(*[F.slice("hashes", k + 1, windows).alias(f"w{k}") for k in cared])
    placed = df.select(key, F.transform("words", lambda w: F.hash(w)).alias("hashes")).select(
        key, F.posexplode(zipped).alias(at, "w")
    )
    seeds = [
        F.xxhash64(F.lit(int(mask, 2)), *[F.col(f"w.w{k}") for k in cared if mask[k] == "1"])
        for mask in masks
    ]
    return placed.select(key, at, F.explode(F.array(*seeds)).alias("seed"))


def contaminated_texts(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 12,
    agreement: float = 0.75,
    masks: Sequence[str] = MASKS,
) -> DataFrame:
    """``text_key, item_id, matched``: each text with each benchmark item it holds.

    ``text_key`` is ``xxhash64`` of the whole text, so equal texts are checked
    once.  An item is held if ``window`` of its words in a row (all of them, if
    it has fewer) line up with words of the text and at least ``agreement`` of
    these agree; ``matched`` is the number that agree in its best stretch.
    An item with fewer words than a mask is held only word for word, and one of
    fewer than ``LEAST_INSIDE`` words only if it is a whole line or the whole text.
    Null and empty texts hold nothing, and items without words are in no text.
    """
    items = benchmark.select(
        F.col(item_column).alias("item_id"), F.filter(words_of(F.col(item_text_column)), lambda w: w != "").alias("item_words")
    ).where(F.size("item_words") > 0).distinct()
    items = kept(items, "benchmark-items")
    span, count = len(masks[0]), F.size("item_words")
    # At most one row per length below that of a mask.
    lengths = [row.n for row in items.where(count < span).select(count.alias("n")).distinct().collect()]
    short = {n: "1" * n + "0" * (span - n) for n in lengths if n >= LEAST_INSIDE}
    texts = docs.select(F.col(text_column).cast("string").alias("text")).where("text is not null")
    texts = texts.select(F.xxhash64("text").alias("text_key"), "text")
    # A passage cut off by the start or end of a text counts the words beyond as changed.
    before = int((1 - agreement) * window)
    after = max([before, *(span - n for n in short)])

    item_words = items.select(F.struct("item_id", "item_words").alias("item"), F.col("item_words").alias("words"))
    wanted = _placed_seeds(item_words.where(F.size("words") >= span), masks, "item", "item_at")
    for n, mask in short.items():
        filled = item_words.where(F.size("words") == n).withColumn("words", F.concat("words", _blanks(span - n)))
        wanted = wanted.unionByName(_placed_seeds(filled, [mask], "item", "item_at"))
    wanted = kept(wanted.select("item.item_id", "item_at", "seed").distinct(), "benchmark-seeds")
    text_words = F.concat(_blanks(before), words_of(F.col("text")), _blanks(after)).alias("words")
    found = _placed_seeds(texts.select("text_key", text_words), [*masks, *short.values()], "text_key", "at")
    hits = found.join(broadcast_if_small(wanted), "seed")
    shift = (F.col("at") - before - F.col("item_at")).alias("shift")
    aligned = kept(hits.select("text_key", "item_id", shift).distinct(), "benchmark-hits")

    length = F.least(count, F.lit(window))
    needed = F.when(count < span, length).otherwise(F.lit(agreement) * length)

    def agreeing(words: Column) -> Column:
        return F.transform("item_words", lambda w, j: F.when(F.get(words, j + F.col("shift")) == w, 1).otherwise(0))

    def best(agree: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size("item_words") - length + 1)
        return F.array_max(
            F.transform(starts, lambda i: F.aggregate(F.slice(agree, i, length), F.lit(0), lambda total, one: total + one))
        )

    found = (
        texts.join(broadcast_if_small(aligned), "text_key")
        .join(items, "item_id")
        .select("text_key", "item_id", needed.alias("needed"), _once(_once(words_of(F.col("text")), agreeing), best).alias("matched"))
        .where(F.col("matched") >= F.col("needed"))
        .groupBy("text_key", "item_id")
        .agg(F.max("matched").alias("matched"))
    )
    if min(lengths, default=LEAST_INSIDE) >= LEAST_INSIDE:
        return found
    lines = texts.select("text_key", F.explode(F.array_append(F.split("text", "\n"), F.col("text"))).alias("line"))
    lines = lines.select("text_key", F.filter(words_of(F.col("line")), lambda w: w != "").alias("item_words"))
    whole = lines.join(broadcast_if_small(items.where(count < LEAST_INSIDE)), "item_words")
    return found.unionByName(whole.select("text_key", "item_id", count.alias("matched")).distinct())


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``id_column, item_id, matched``: each document with each benchmark item it holds.

    See :func:`contaminated_texts` for what counts; repeated rows are repeated.
    """
    found = kept(contaminated_texts(docs, benchmark, **options), "contaminated")
    text = F.col(options.get("text_column", "text")).cast("string")
    keyed = docs.select(id_column, text.alias("text")).where("text is not null").select(id_column, F.xxhash64("text").alias("text_key"))
    return keyed.join(broadcast_if_small(found), "text_key").select(id_column, "item_id", "matched")


def clean_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, unchanged."""
    found = kept(contaminated_texts(docs, benchmark, **options).select("text_key").distinct(), "contaminated")
    text = F.col(options.get("text_column", "text")).cast("string")
    # A null text hashes to a fixed number that no contaminated text is looked up by.
    return docs.join(
        broadcast_if_small(found), F.when(text.isNotNull(), F.xxhash64(text)) == found["text_key"], "left_anti"
    )
