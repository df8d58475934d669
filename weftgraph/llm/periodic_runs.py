"""Stretches of a text that repeat themselves, found with minimizers at several scales.

A run is a stretch of words with a smallest period, at least four periods and
six words long, that no neighbouring word extends.  Periods of up to 8 words
are found by comparing the text with itself at each distance.  For longer ones
a scale takes the hashes of all windows of ``g`` words (``g`` at least the period
and less than twice it) and picks those that are the least of their
neighbourhood.  Inside a run the same hash comes back after exactly one period,
so pairs of equal minimizers at that distance seed the run, and comparing words
from there on finds its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.distinct_words import numbered_words, parts
from weftgraph.llm.words import mix

SHORT_PERIOD = 8
LEAST_PERIODS, LEAST_WORDS = 4, 6
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _equal_from(flat: np.ndarray, at: np.ndarray, lag: np.ndarray, step: int, width: int) -> np.ndarray:
    """How many words from ``at`` on, going by ``step``, equal those ``lag`` further right."""
    reach, open_ = np.zeros(len(at), np.int64), np.arange(len(at))
    while len(open_):
        places = at[open_, None] + step * (reach[open_, None] + np.arange(width))
        there = np.clip(places + lag[open_, None], 0, len(flat) - 1)
        equal = flat[np.clip(places, 0, len(flat) - 1)] == flat[there]
        through = equal.all(axis=1)
        reach[open_] += np.where(through, width, equal.argmin(axis=1))
        open_ = open_[through]
    return reach


def _at_scale(flat: np.ndarray, hashes: np.ndarray, g: int) -> list[np.ndarray]:
    """Start, end and period of stretches with a period above ``g / 2`` and up to ``g``; ``hashes`` are of ``g`` words."""
    window, least = g // 2, hashes.copy()
    k = 1
    while k < window:  # the least of k hashes gives that of 2k
        np.minimum(least[:-k], least[k:], out=least[:-k])
        k *= 2
    picked = hashes == least
    picked[window - 1 :] |= hashes[window - 1 :] == least[: len(least) - window + 1]
    at = np.flatnonzero(picked)
    at = at[np.argsort(hashes[at], kind="stable")]
    lag = np.diff(at)
    seeds = (hashes[at[1:]] == hashes[at[:-1]]) & (lag > g // 2) & (lag <= g)
    at, lag = at[:-1][seeds], lag[seeds]
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    # Seeds of one period whose windows touch lie in one stretch.
    new = np.append(True, (np.diff(lag) != 0) | (np.diff(at) > g))[: len(at)]
    first, last, lag = at[new], at[np.append(new[1:], True)[: len(at)]], lag[new]
    starts = first - _equal_from(flat, first - 1, lag, -1, window)
    ends = last + g + _equal_from(flat, last + g, lag, 1, window)
    return [starts, ends + lag, lag]


def find_runs(numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of all runs, by text, start and period.

    Text ``i`` has the words ``numbers[bounds[i]:bounds[i + 1]]``, equal numbers
    being equal words.
    """
    sizes = np.diff(bounds)
    # A mark of its own stands before each text and at the end, so that nothing repeats across them.
    marks = bounds + np.arange(len(bounds))
    flat = np.empty(len(numbers) + len(bounds), np.int64)
    flat[marks] = -1 - np.arange(len(bounds))
    flat[np.arange(len(numbers)) + np.repeat(np.arange(len(sizes)), sizes) + 1] = numbers

    found = [np.zeros((3, 0), np.int64)]
    for lag in range(1, min(SHORT_PERIOD, len(flat) - 1) + 1):
        edges = np.flatnonzero(np.diff((flat[:-lag] == flat[lag:]).astype(np.int8), prepend=0, append=0))
        starts, ends = edges[0::2], edges[1::2] + lag
        long_enough = ends - starts >= max(LEAST_PERIODS * lag, LEAST_WORDS)
        found.append(np.stack([starts, ends, np.full(len(starts), lag)])[:, long_enough])

    hashes, place, g = mix(flat.astype(np.uint64)), np.arange(len(flat)), 1
    while True:
        # Texts that cannot hold a run of this scale are left out from here on.
        enough = sizes >= LEAST_PERIODS * (max(g, SHORT_PERIOD) + 1)
        if not enough.any():
            break
        stay = np.append(np.repeat(enough, sizes + 1), True)
        flat, hashes, place, sizes = flat[stay], hashes[stay], place[stay], sizes[enough]
        after = np.append(hashes[g:], mix(place[len(place) - g :].astype(np.uint64) + _BASE))
        hashes, g = mix(hashes * _BASE + after), 2 * g
        if g > SHORT_PERIOD:
            starts, ends, lag = _at_scale(flat, hashes, g)
            long_enough = ends - starts >= LEAST_PERIODS * lag
            found.append(np.stack([place[starts], place[starts] + ends - starts, lag])[:, long_enough])

    starts, ends, period = np.concatenate(found, axis=1)
    # A stretch is also found at multiples of its period; the smallest counts.
    order = np.lexsort((period, ends, starts))
    starts, ends, period = starts[order], ends[order], period[order]
    new = np.append(True, (np.diff(starts) != 0) | (np.diff(ends) != 0))[: len(starts)]
    starts, length, period = starts[new], (ends - starts)[new], period[new]
    text = np.searchsorted(marks, starts, "right") - 1
    starts = starts - marks[text] - 1
    order = np.lexsort((period, starts, text))
    return text[order], starts[order], length[order], period[order]


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in map(lambda s: batch.slice(s.start, s.stop - s.start), parts(batch["text"])):
            numbers, bounds, words = numbered_words(part["text"])
            text, start, length, period = find_runs(numbers, bounds)
            # Words after the first period of some run are repetition.
            change = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(change, bounds[text] + start + period, 1)
            np.add.at(change, bounds[text] + start + length, -1)
            stay = np.cumsum(change[:-1]) == 0
            left = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(stay)])[bounds], words.take(pa.array(numbers[stay])).cast(pa.large_string()))
            runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(bounds))).astype(np.int32), runs)
            collapsed = pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.diff(bounds)), runs, collapsed], ["id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, n_words, runs, collapsed`` for every document.

    ``runs`` lists ``start, length, period`` in words from 0, by start and then
    period.  ``collapsed`` is the text without what a run repeats: each run keeps
    its first period, and the words left are joined by single spaces.  Whole
    texts are searched, and all runs are found.  A null text has no words; rows
    with null or repeated ids are kept apart; other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return rows.mapInArrow(_described, schema).withColumnRenamed("id", id_column)


def run_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row of figures for each row of :func:`periodic_runs`.

    ``n_runs``; ``start, length, period, exponent_milli`` of the run with the most
    periods (the first such, null without a run); and SHA-256 digests of all runs,
    a line ``start,length,period`` each, and of the collapsed text.
    """
    by_periods = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("first"), (-r["period"]).alias("short"), r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select("*", F.array_max(by_periods)["run"].alias("best")).select(
        id_column, F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
