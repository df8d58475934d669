"""Line-first cleaning: lines are judged one by one, then the document by what is left.

A line is removed if it reads as navigation (short labels between separators),
as boilerplate (a stock phrase of web pages, or an earlier line again), or as
debris (mostly symbols, words with symbols stuck to them, one word over and
over, or shouted capitals).  A document that loses too much of its text is
rejected, as is one that is too short or repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.words import counts_in, shingle_hashes, table, text_bytes, word_hashes

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
#: Stock phrases of web pages; they only count in lines of at most BOILERPLATE_WORDS words.
BOILERPLATE = re.compile(
    r"\b(all rights reserved|cookie (policy|settings|preferences)|accept (all )?cookies|privacy policy|terms (of use|of service|and conditions)"
    r"|enable javascript|subscribe (now|to our)|skip to (main )?content|page not found|lorem ipsum)\b",
    re.IGNORECASE,
)
#: Labels of links and buttons, which also occur in sentences; they count in lines of at most LABEL_WORDS words.
LABEL = re.compile(r"\b(sign (in|up)|log ?in|click here|read more|share (this|on)|back to top|powered by \w+|follow us|add to cart)\b", re.IGNORECASE)
BOILERPLATE_WORDS, LABEL_WORDS = 12, 4
_SEPARATORS = re.compile(r"(?:^|\s)(?:[|»›>•·]|::|/)(?=\s|$)")
_STUCK = re.compile(r"\w[.,]?[#*$%&|<>]{2,}(?=\s|$)")
_TEXTS_AT_ONCE = 1024


def fault(line: str) -> str | None:
    """Why a line with words is removed, or None if it stays."""
    words = line.split()
    n = len(words)
    if n == 0:
        return None
    if n <= BOILERPLATE_WORDS and (BOILERPLATE.search(line) or n <= LABEL_WORDS and LABEL.search(line)):
        return "boilerplate"
    if n >= 3 and ("|" in line or ">" in line or "»" in line or "›" in line or "•" in line or "·" in line or "/ " in line or "::" in line):
        if 4 * len(_SEPARATORS.findall(line)) >= n:
            return "navigation"
    if any(s in line for s in ("##", "**", "$$", "%%", "&&", "||", "<<", ">>")) and 3 * len(_STUCK.findall(line)) >= n:
        return "symbols"
    if not any(map(str.isalnum, line)):
        return "symbols"
    if n >= 10 and 5 * len(set(words)) <= n:
        return "repetition"
    if n >= 5 and line.isupper():
        return "capitals"
    return None


def cleaned(text: str) -> tuple[str, int]:
    """The text without failing lines, and how many characters they held."""
    kept, removed, seen = [], 0, set()
    for line in text.split("\n"):
        if line in seen or fault(line):
            removed += len(line)
            continue
        if len(line) > 0 and not line.isspace():
            seen.add(line)
        kept.append(line)
    return "\n".join(kept), removed


def repeated_words(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and how many stand in a run of ``size`` words that the text repeats."""
    words, ends = word_hashes(texts)
    n = np.diff(ends)
    shingles, bounds = shingle_hashes(words, ends, size)
    owner = np.repeat(np.arange(len(n)), np.diff(bounds))
    full = np.repeat(n >= size, np.diff(bounds))
    # Equal keys: the same run in the same text.
    key = shingles * np.uint64(0x9E3779B97F4A7C15) + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    first = np.flatnonzero(twice & full)
    first = first - bounds[owner[first]] + ends[owner[first]]
    covered = np.zeros(len(words) + size + 1, np.int64)
    np.add.at(covered, first, 1)
    np.add.at(covered, first + size, -1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(covered)[: len(words)] > 0)])
    return n, np.diff(inside[ends])


def _measured(most_lost: float):
    letters = np.zeros(256, np.uint8)
    letters[:128] = 1
    letters[192:] = 1  # the first byte of every longer character
    letters[[ord(c) for c in SPACES]] = 0
    symbols = table(SYMBOLS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                data, bounds = text_bytes(part["text"])
                n, repeated = repeated_words(part["text"])
                texts, lost, copies = [], [], []
                for text in part["text"].to_pylist():
                    text = text or ""
                    left, removed = cleaned(text)
                    texts.append(left)
                    lost.append(removed / max(1, len(text)))
                    lines = [line for line in text.split("\n") if line.strip(SPACES)]
                    copies.append(len(lines) - len(set(lines)))
                failed = (n < 10) | (100 * repeated > 20 * n)
                columns = {
                    "n_words": n, "word_chars": counts_in(data, bounds, letters), "n_symbols": counts_in(data, bounds, symbols),
                    "n_dup_lines": np.array(copies, np.int64), "n_repeat_words": repeated, "base_failed": failed,
                    "lost_share": np.array(lost, float), "kept": ~failed & (np.array(lost, float) <= most_lost),
                }
                arrays = [part["id"], pa.array(texts, pa.string()), *map(pa.array, columns.values())]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "cleaned_text", *columns])

    return run


def judged_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_lost: float = 0.5) -> DataFrame:
    """Every document with its cleaned text, its counts and whether it is kept.

    Columns: ``id_column, cleaned_text, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, lost_share, kept``.  A document is
    kept if it has at least 10 words, at most a fifth of them in repeated runs
    of five words, and loses at most ``most_lost`` of its characters to the line
    rules.  A null text counts as empty and is rejected; rows with null or
    repeated ids are kept apart; other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, cleaned_text string, n_words bigint, word_chars bigint, n_symbols bigint,"
        " n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, lost_share double, kept boolean"
    )
    return rows.mapInArrow(_measured(most_lost), schema).withColumnRenamed("id", id_column)
