"""Words and other pieces of many texts as small numbers, found on whole Arrow columns.

Equal pieces get equal numbers by exact comparison, so what follows works on
integer arrays, and costly steps run once per distinct piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weftgraph.llm.words import table, text_bytes

#: Texts are worked on in parts of this many bytes, or one text if it is longer.
PART_BYTES = 1 << 22
#: Bytes of words that end at ASCII white space.
WORD_BYTES = table(" \t\n\v\f\r") == 0


def parts(texts: pa.Array, most: int = PART_BYTES) -> Iterator[slice]:
    """Slices of ``texts`` that hold at most ``most`` bytes, or a single text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield slice(at, stop)
        at = stop


def distinct(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The number of each string ``data[bounds[i]:bounds[i + 1]]``, and the distinct strings in order of number."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    coded = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def numbered_words(texts: pa.Array, members: np.ndarray = WORD_BYTES, folded: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Numbers of all words of ``texts`` in order, the bounds of each text's words, and the distinct words.

    A word is a run of bytes marked in ``members``, a 256-entry table.  ``folded``
    maps every byte to another first.  Null and blank texts have no words.
    """
    data, breaks = text_bytes(texts)
    if folded is not None:
        data = folded[data]
    inside = members[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = breaks[breaks < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    inner = np.cumsum(inside, dtype=np.int64)
    numbers, words = distinct(data[inside], np.append(inner[starts] - 1, inner[-1] if len(inner) else 0))
    return numbers, np.searchsorted(starts, breaks).astype(np.int64), words
