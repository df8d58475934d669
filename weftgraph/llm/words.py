"""Words of many texts as 64-bit hashes, computed on whole Arrow columns.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.  Its hash is a
polynomial over its bytes, read off two prefix sums, so a batch of texts costs
a few numpy passes and no Python call per word.  Texts are hashed in pieces of
about a megabyte, cut between words; memory follows the piece, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit value (SplitMix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) >= n:
        return _powers
    made = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base & _MASK, np.uint64)
        steps[0] = 1
        made.append(np.multiply.accumulate(steps))
    if n <= PIECE_BYTES + 1:  # those of a longer piece are used once
        _powers[:] = made
    return made


def _piece(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of each word of ``data``; a word also ends at each break."""
    inside = _IS_WORD[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0], edge[-1] = inside[0], inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    # At a break between two word bytes one word ends and another starts.
    joined = breaks[(breaks > 0) & (breaks < len(data))]
    joined = joined[inside[joined] & inside[joined - 1]]
    edges = np.flatnonzero(edge)
    if len(joined):
        edges = np.sort(np.concatenate([edges, joined, joined]))
    starts, ends = edges[0::2], edges[1::2]
    power, inverse = _powers_to(len(data) + 1)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def _cuts(data: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that end at a text's end or between words."""
    at = 0
    while at < len(data):
        end, reach = min(at + PIECE_BYTES, len(data)), PIECE_BYTES
        while end < len(data):
            spaces = np.flatnonzero(~_IS_WORD[data[at + 1 : end]])
            k = np.searchsorted(breaks, end, "right") - 1
            best = max(at + 1 + int(spaces[-1]) if len(spaces) else at, int(breaks[k]))
            if best > at:
                end = best
                break
            reach *= 2  # one word longer than the piece
            end = min(at + reach, len(data))
        yield at, end
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in one array and the bounds of each text; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def table(members: str, value: int = 1) -> np.ndarray:
    """A 256-entry table holding ``value`` at the given ASCII characters and 0 elsewhere."""
    out = np.zeros(256, np.uint8)
    out[list(members.encode("ascii"))] = value
    return out


def counts_in(data: np.ndarray, bounds: np.ndarray, members: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked in ``members``, a 256-entry table."""
    out = np.zeros(len(bounds) - 1, np.int64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(members[data], bounds[filled], dtype=np.int64)
    return out


def word_hashes(texts: pa.Array, folded: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the bounds of each text's words.

    Text ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``; null and blank
    texts have none.  ``folded`` maps every byte to another first, for example
    to lower case or to a space.
    """
    data, breaks = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(breaks), np.int64)
    if folded is not None:
        data = folded[data]
    starts, hashes = [], []
    for a, b in _cuts(data, breaks):
        lo, hi = np.searchsorted(breaks, (a, b))
        s, h = _piece(data[a:b], np.unique(breaks[lo:hi]) - a)
        starts.append(s + a)
        hashes.append(h)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), breaks).astype(np.int64)


def folding(instead: dict[str, str] | None = None) -> np.ndarray:
    """A table for ``word_hashes``: lower case, ASCII punctuation as spaces, then ``instead``."""
    out = np.array([ord(chr(c).lower()) if chr(c).isalnum() or c < 33 or c > 126 else 32 for c in range(128)] + [*range(128, 256)])
    for old, new in (instead or {}).items():
        out[ord(old)] = ord(new)
    return out.astype(np.uint8)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, with their bounds.

    A text of fewer words, but at least one, has one shingle: all its words.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out = np.concatenate([[0], np.cumsum(made)]).astype(np.int64)
    first = np.repeat(bounds[:-1] - out[:-1], made) + np.arange(out[-1])
    left = np.repeat(bounds[1:], made) - first
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        there = left > k
        word = words[np.minimum(first + k, len(words) - 1)] if len(words) else total
        total = np.where(there, total * np.uint64(_BASE) + word, total)
    return mix(total + np.minimum(left, size).astype(np.uint64)), out
