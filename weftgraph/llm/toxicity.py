"""A toxicity classifier: boosted trees over dense features, calibrated.

Features are the density of insulting words (a fixed list, and words that the
labelled rows show to be far more frequent in toxic texts), how close they
stand to a second-person word, insults spelt with digits or symbols, and the
rates of capitals, punctuation and symbols inside words.  Gradient-boosted
trees score them, and isotonic regression on rows that the trees did not see
turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.labelled import training_texts
from weftgraph.llm.storage import kept
from weftgraph.llm.words import counts_in, folding, table, text_bytes, word_hashes

#: Common insults in English, German, French and Spanish.
INSULTS = """
asshole bastard bitch clown crap creep cretin cunt damn degenerate dickhead disgusting dumb dumbass
fool freak fuck fucking garbage hate idiot idiotic idiots imbecile jerk kill loser losers lunatic
maggot moron morons motherfucker parasite pathetic pig prick scum scumbag shit shithead shut slut
stupid sucker trash ugly useless vermin whore wimp worthless
arschloch abschaum blödmann depp dreckig dumm dummkopf hurensohn idioten mistkerl scheiße schlampe
trottel vollidiot wertlos
abruti bâtard connard connasse crétin débile dégoûtant imbécile merde ordure pathétique putain salaud salope
basura cabrón cretino escoria estúpido estúpida gilipollas idiota imbécil inútil mierda patético pendejo puta
""".split()
#: Words that address the reader in the same languages.
SECOND_PERSON = """
you your yours yourself youre u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos
tú ti tus usted ustedes vosotros
""".split()
NEAR = 5
_FOLD = folding()
#: Digits and symbols read as the letters that they stand for in disguised words.
_UNMASKED = folding({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
_CAPITALS, _LETTERS = table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), table("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOUD, _PUNCTUATION = table("!?"), table(".,;:!?'\"()-")
_MASKING = table("*@$#0134578_")
_TEXTS_AT_ONCE = 1024


def lexicon_hashes(words: list[str]) -> np.ndarray:
    return np.unique(word_hashes(pa.array([" ".join(words)]), _FOLD)[0])


def features(texts: pa.Array, learned: np.ndarray) -> np.ndarray:
    """One row of dense features per text; all 0 for a text without words."""
    data, bounds = text_bytes(texts)
    size = np.maximum(np.diff(bounds), 1)
    words, ends = word_hashes(texts, _FOLD)
    n = np.maximum(np.diff(ends), 1)

    def per_text(marked: np.ndarray, limits: np.ndarray = ends) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[limits])

    insults = np.isin(words, lexicon_hashes(INSULTS))
    taught = np.isin(words, learned)
    either = insults | taught
    # Second-person words up to NEAR places before or after each word.
    summed = np.concatenate([[0], np.cumsum(np.isin(words, lexicon_hashes(SECOND_PERSON)))])
    at = np.flatnonzero(either)
    text = np.searchsorted(ends, at, "right")
    low, high = np.maximum(at - NEAR, ends[text - 1]), np.minimum(at + NEAR + 1, ends[text])
    close = np.zeros(len(words), bool)
    close[at] = summed[high] > summed[low]

    unmasked, unmasked_ends = word_hashes(texts, _UNMASKED)
    disguised = per_text(np.isin(unmasked, lexicon_hashes(INSULTS)), unmasked_ends) - per_text(insults)
    letter = _LETTERS[data].astype(bool)
    inside = np.zeros(len(data), np.uint8)
    inside[1:-1] = letter[:-2] & letter[2:] & _MASKING[data[1:-1]].astype(bool)
    columns = [
        np.log1p(per_text(insults)), per_text(insults) / n, np.log1p(per_text(taught)), per_text(taught) / n,
        np.log1p(per_text(close)), np.maximum(disguised, 0) / n, per_text(inside, bounds) / n,
        counts_in(data, bounds, _CAPITALS) / size, counts_in(data, bounds, _LOUD) / size,
        counts_in(data, bounds, _PUNCTUATION) / size,
    ]
    return np.stack(columns, axis=1).astype(float)


def _described(batches: Iterator[pa.RecordBatch], learned: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            part = batch.slice(at, _TEXTS_AT_ONCE)
            yield part.append_column("features", _lists(features(part["text"], learned))).drop_columns(["text"])


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.reshape(-1)))


@dataclass
class ToxicityModel:
    learned: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def learned_lexicon(texts: DataFrame, least_texts: int = 20, times: float = 8.0, words: int = 500) -> list[str]:
    """Words of the training texts that are ``times`` as frequent in toxic ones as in others."""
    split = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")
    total = texts.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    if not total["toxic"] or not total["clean"]:
        return []
    seen = texts.select("label", split).where("word != ''").groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    odds = (F.col("toxic") / total["toxic"]) / ((F.col("clean") + 0.5) / total["clean"])
    best = seen.where((F.col("toxic") >= least_texts) & (odds >= times)).orderBy(odds.desc(), "word").limit(words)
    return [row["word"] for row in best.collect()]


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 20000) -> ToxicityModel:
    """A model of ``labels.toxic``, fitted on at most ``rows`` labelled documents.

    A quarter of them calibrates.  Without rows of both labels the score of
    every text is the share of toxic rows, or 0 for no rows.
    """
    texts = kept(training_texts(docs, labels, "toxic", rows), "toxicity-texts")
    share = texts.agg(F.avg("label")).first()[0] or 0.0
    learned = lexicon_hashes(learned_lexicon(texts))
    told = texts.select("text", "label", (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4)) == 0).alias("calibrates"))
    described = told.mapInArrow(lambda batches: _described(batches, learned), "label double, calibrates boolean, features array<double>")
    rows_ = kept(described, "toxicity-features").select("label", "calibrates", array_to_vector("features").alias("features"))
    fitted = rows_.where("not calibrates").coalesce(4)
    if fitted.select("label").distinct().count() < 2:
        return ToxicityModel(learned, None, None, share)
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(fitted)
    scored = _raw(trees, rows_.where("calibrates").coalesce(4)).select("label", "raw")
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(scored) if not scored.isEmpty() else None
    return ToxicityModel(learned, trees, calibration, share)


def _raw(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, score`` for every row: the chance from 0 to 1 that the text is toxic.

    Whole texts are read.  Null and empty texts are scored as texts without
    words; rows with null or repeated ids are kept.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    if model.trees is None:
        return rows.select(F.col("id").alias(id_column), F.lit(model.share).alias("score"))
    learned = model.learned
    kind = rows.schema["id"].dataType.simpleString()
    described = rows.mapInArrow(lambda batches: _described(batches, learned), f"id {kind}, features array<double>")
    scored = _raw(model.trees, described.select("id", array_to_vector("features").alias("features")))
    if model.calibration is not None:
        scored = model.calibration.transform(scored)
    else:
        scored = scored.withColumn("score", F.col("raw"))
    return scored.select(F.col("id").alias(id_column), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
