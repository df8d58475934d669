"""SentencePiece BPE on whole Arrow columns: vectorised merge rounds, and back to text.

Texts are cut wherever no piece of the vocabulary spans the cut, and each
distinct stretch is encoded once.  All of them are merged together, in flat
symbol arrays: a round finds the best-ranked pair of every stretch, merges its
occurrences from the left, and closes the gaps, until no pair is left.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.distinct_words import distinct, parts
from weftgraph.llm.words import text_bytes

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
WINDOW_BYTES = 1 << 21
#: Symbols fit in this many bits: pieces, and after them all characters that are no piece.
_BITS = 21


def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << _BITS) | right


def _found(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


@dataclass
class PieceModel:
    """Tables of a SentencePiece BPE vocabulary; a space stands for the mark that pieces use."""

    letters: np.ndarray  # by code point: the id of a character that is a piece, else -1, as the last entry
    byte_ids: np.ndarray  # ids of the 256 byte pieces
    joined: np.ndarray  # by two neighbouring bytes: whether a piece may span them
    pairs: np.ndarray  # mergeable pairs, sorted; rank and id of what they make
    ranks: np.ndarray
    makes: np.ndarray
    hasty: np.ndarray  # by rank: whether the new piece can merge again before others of this rank
    text: np.ndarray  # bytes of all pieces, and where each ends
    ends: np.ndarray
    marked: np.ndarray  # whether a piece starts with the mark
    begin: int
    end: int
    space_run: int = 0  # long runs of spaces fall into cells of this length; 0 if not

    def _merged(self, stretches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all stretches in a row, and the bounds of each one's ids."""
        data, bounds = text_bytes(stretches)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        firsts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]  # of each stretch, in characters
        known = self.letters[np.minimum(points, len(self.letters) - 1)]
        done = np.where(known >= 0, known, len(self.ends) + points)

        starts, symbols, place = firsts[:-1], done.copy(), np.arange(len(done))
        pair = np.append(_found(self.pairs, _keys(done[:-1], done[1:])), -1)
        pair[starts[1:] - 1] = -1
        none = self.ranks[-1]
        while len(symbols):
            rank = self.ranks[pair]  # pair -1 is the last entry, which no pair has
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            if (best == none).any():  # stretches without a pair are finished
                live = best < none
                stay = np.repeat(live, sizes)
                symbols, place, pair, rank = symbols[stay], place[stay], pair[stay], rank[stay]
                best, sizes = best[live], sizes[live]
                starts = np.cumsum(sizes) - sizes
                if not len(symbols):
                    break
            owner = np.repeat(np.arange(len(starts)), sizes)
            at = np.flatnonzero(rank == best[owner])
            # Of pairs that overlap, every other one merges, from the left.
            order = np.arange(len(at))
            new = np.append(True, np.diff(at) != 1)
            chosen = (order - np.maximum.accumulate(np.where(new, order, 0))) % 2 == 0
            chosen &= ~self.hasty[best[owner[at]]] | np.append(True, np.diff(owner[at]) > 0)
            left = at[chosen]
            symbols[left] = done[place[left]] = self.makes[pair[left]]
            done[place[left + 1]] = -1
            stay = np.ones(len(symbols), bool)
            stay[left + 1] = False
            now = np.cumsum(stay) - 1
            symbols, place, pair, starts, left = symbols[stay], place[stay], pair[stay], now[starts], now[left]
            last = np.zeros(len(symbols), bool)
            last[np.append(starts[1:], len(symbols)) - 1] = True
            changed = np.concatenate([left, left[left > 0] - 1])
            after = np.minimum(changed + 1, len(symbols) - 1)
            pair[changed] = np.where(last[changed], -1, _found(self.pairs, _keys(symbols[changed], symbols[after])))

        # Characters that are no piece become the pieces of their bytes.
        stay = done >= 0
        kept = np.concatenate([[0], np.cumsum(stay)])[firsts]
        done = done[stay]
        unknown = np.flatnonzero(done >= len(self.ends))
        width = np.ones(len(done), np.int64)
        if len(unknown):
            spelled = [chr(c).encode() for c in done[unknown] - len(self.ends)]
            width[unknown] = [len(s) for s in spelled]
            is_byte = np.repeat(done >= len(self.ends), width)
            done = np.repeat(done, width)
            done[is_byte] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return done.astype(np.uint32), np.concatenate([[0], np.cumsum(width)])[kept]

    def _cuts(self, data: np.ndarray, breaks: np.ndarray) -> np.ndarray:
        """Places inside ``data`` that no piece spans, the ``breaks`` between texts among them."""
        apart = np.append(False, ~self.joined[(data[:-1].astype(np.uint16) << 8) | data[1:]])
        apart[breaks[(breaks > 0) & (breaks < len(data))]] = True
        return np.flatnonzero(apart)

    def _cells(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """``bounds`` and the places where long runs of spaces fall into cells."""
        edges = np.flatnonzero(np.diff((data == 0x20).astype(np.int8), prepend=0, append=0))
        wide = np.flatnonzero(edges[1::2] - edges[0::2] > self.space_run)
        cells = []
        for start, stop in zip(edges[0::2][wide], edges[1::2][wide], strict=True):
            inner = bounds[np.searchsorted(bounds, start, "right") : np.searchsorted(bounds, stop)]
            cells += [np.arange(a + self.space_run, b, self.space_run) for a, b in itertools.pairwise([start, *inner, stop])]
        return np.sort(np.concatenate([bounds, *cells])) if cells else bounds

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each between the begin and end id, and the bounds of each text's ids."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
        none, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), none, pc.binary_join_element_wise(space, texts, none))
        data, breaks = text_bytes(texts)
        ids, before, total, at = [], [np.zeros(1, np.int64)], 0, 0
        places = [np.zeros(1, np.int64)]
        while at < len(data):
            end = min(at + WINDOW_BYTES, len(data))
            cuts = self._cuts(data[at:end], breaks - at)
            while end < len(data) and not len(cuts):  # one stretch longer than the window
                end = min(2 * end - at, len(data))
                cuts = self._cuts(data[at:end], breaks - at)
            if end < len(data):
                end, cuts = at + int(cuts[-1]), cuts[:-1]
            bounds = np.concatenate([[0], cuts, [end - at]])
            if self.space_run:
                bounds = self._cells(data[at:end], bounds)
            numbers, stretches = distinct(data[at:end], bounds)
            merged, ends = self._merged(stretches)
            counts = np.diff(ends)[numbers]
            upto = np.cumsum(counts)
            ids.append(merged[np.repeat(ends[numbers] - upto + counts, counts) + np.arange(upto[-1])])
            before.append(total + upto)
            places.append(at + bounds[1:])
            total, at = total + int(upto[-1]), end
        inner = np.concatenate(before)[np.searchsorted(np.concatenate(places), breaks)]
        outer = inner + 2 * np.arange(len(breaks))
        out = np.empty(outer[-1], np.uint32)
        out[outer[:-1]], out[outer[1:] - 1] = self.begin, self.end
        if ids:
            out[np.arange(inner[-1]) + np.repeat(2 * np.arange(len(texts)) + 1, np.diff(inner))] = np.concatenate(ids)
        return out, outer

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The text of each run of ids; the space put before a text is taken off again."""
        ends = self.ends[ids]
        sizes = ends - np.where(ids > 0, self.ends[ids - 1], 0)
        upto = np.concatenate([[0], np.cumsum(sizes)])
        data = self.text[np.repeat(ends - upto[1:], sizes) + np.arange(upto[-1])]
        at = upto[bounds]
        # The mark that a text's first written piece starts with is the added space.
        writes = np.flatnonzero(sizes)
        first = np.searchsorted(writes, bounds[:-1])
        led = np.zeros(len(bounds) - 1, bool)
        some = at[1:] > at[:-1]
        led[some] = self.marked[ids[writes[first[some]]]]
        stay = np.ones(len(data), bool)
        stay[at[:-1][led]] = False
        at = np.concatenate([[0], np.cumsum(stay)])[at]
        texts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(at), pa.py_buffer(data[stay])])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:  # ids that were not made from text can break characters apart
            return pa.array([_mended(t) for t in texts.to_pylist()], pa.large_string())


def _mended(data: bytes) -> str:
    """``data`` as text, with a replacement character for every byte that fits nowhere."""
    out = []
    while data:
        try:
            return "".join([*out, data.decode()])
        except UnicodeDecodeError as e:
            out += [data[: e.start].decode(), "\N{REPLACEMENT CHARACTER}" * (e.end - e.start)]
            data = data[e.end :]
    return "".join(out)


def load_pieces(model_file: str) -> PieceModel:
    """The tables of a SentencePiece BPE model with byte pieces that leaves texts as they are."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    count = model.get_piece_size()
    probe = "\N{LATIN SMALL LIGATURE FI}\t \N{LATIN CAPITAL LETTER E WITH ACUTE}  "
    if any(map(model.is_unused, range(count))) or model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
        raise ValueError(f"{model_file} changes texts before it encodes them, or has unused pieces")
    special = [model.is_control(i) or model.is_unknown(i) for i in range(count)]
    byte_ids = [i for i in range(count) if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError(f"{model_file} has no pieces for single bytes")
    pieces = {model.id_to_piece(i).replace(SPACE, " "): i for i in range(count) if not special[i] and not model.is_byte(i)}
    scores = {piece: model.get_score(i) for piece, i in pieces.items()}
    # Equal scores share a rank, so that of such pairs the leftmost goes first.
    rank_of = {score: k for k, score in enumerate(sorted(set(scores.values()), reverse=True))}
    rank = {piece: rank_of[score] for piece, score in scores.items()}

    joined = np.zeros(1 << 16, bool)
    joined.reshape(256, 256)[:, 0x80:0xC0] = True  # inside a character
    pairs, hasty = {}, np.zeros(len(rank_of) + 1, bool)
    for piece, i in pieces.items():
        for k in range(1, len(piece)):
            a, b = piece[:k], piece[k:]
            joined[a[-1].encode()[-1] << 8 | b[0].encode()[0]] = True
            if a in pieces and b in pieces:
                pairs[pieces[a] << _BITS | pieces[b]] = rank[piece], i
                for half in (a, b):
                    hasty[rank[half]] |= rank[piece] <= rank[half]
    keys = np.array(sorted(pairs), np.int64)
    single = {ord(piece): i for piece, i in pieces.items() if len(piece) == 1}
    letters = np.full(max(single, default=0) + 2, -1)
    letters[list(single)] = list(single.values())

    # A control piece writes nothing; the unknown one writes its mark.
    shown = [b"" if model.is_control(i) else model.decode([i]).encode() if special[i] else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(count)]
    for value, i in enumerate(byte_ids):
        shown[i] = bytes([value])
    made = PieceModel(
        letters=letters, byte_ids=np.array(byte_ids), joined=joined, pairs=keys,
        ranks=np.array([pairs[k][0] for k in keys] + [len(rank_of)]), makes=np.array([pairs[k][1] for k in keys]), hasty=hasty,
        text=np.frombuffer(b"".join(shown), np.uint8), ends=np.cumsum([len(s) for s in shown]),
        marked=np.array([model.id_to_piece(i).startswith(SPACE) for i in range(count)]), begin=model.bos_id(), end=model.eos_id(),
    )
    # Runs of spaces that merge after all else, from the left, make one longest run after the other.
    runs = {piece: rank[piece] for piece in pieces if len(piece) > 1 and not piece.strip(" ")}
    longest = max(runs, key=len, default="")
    last = set(runs.values()) == {len(rank_of) - 1} and not any(piece.startswith("  ") and piece.strip(" ") for piece in pieces)
    if last and made._merged(pa.array([2 * longest], pa.large_binary()))[0].tolist() == 2 * [pieces[longest]]:
        made.space_run = len(longest)
    return made


def with_piece_ids(docs: DataFrame, model: PieceModel, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text, as little-endian 32-bit integers in one binary value.

    The ids are those of the sentencepiece library, with begin and end id.  A
    null text is encoded as an empty one: these two ids.  An existing column of
    that name is replaced; all rows stay, repeated ones too.  A text without
    spaces takes as many rounds as it has different merges.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        packed = [pa.array([], pa.binary())]
        for part in parts(texts):
            ids, bounds = model.encode(texts[part])
            buffers = [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
            packed.append(pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers))
        return pa.concat_arrays(packed)

    return docs.withColumn(ids_column, encoded(F.col(text_column).cast("string")))


def with_piece_text(docs: DataFrame, model: PieceModel, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """``docs`` with the text of its ids, as the sentencepiece library decodes ids made from a text; null has no ids."""

    @F.arrow_udf("string")
    def decoded(values: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.string())]
        for part in parts(values):
            data, bounds = text_bytes(values[part])
            texts.append(model.decode(data.view("<u4").astype(np.int64), bounds // 4).cast(pa.string()))
        return pa.concat_arrays(texts)

    return docs.withColumn(text_column, decoded(F.col(ids_column)))
