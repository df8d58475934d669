"""Token ids in seekable zstandard files.

Each document is one zstandard frame of little-endian 32-bit ids.  After the
frames come two skippable frames: the documents' ids, and the seek table of
the public seekable format, with each frame's compressed and plain size and
the low half of its XXH64.  Any zstandard reader can unpack a file; a reader
that knows the table fetches and checks only the documents it wants.
"""

from __future__ import annotations

import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weftgraph.llm.storage import kept, new_file, opened
from weftgraph.session import scratch_path

_IDS_MAGIC, _TABLE_MAGIC, _SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_FOOTER = "<IBI"
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])
#: Byte-level BPE never joins across a single space between two visible characters.
_SINGLE_SPACE = re.compile(r" (?<=\S )(?=\S)")
#: Pieces whose ids a process remembers in each of two tables (about 35 MB); beyond it the table starts anew.
REMEMBERED_PIECES = 300_000
#: Pieces of Latin letters, plain punctuation and single line breaks, which the
#: tokenizer splits at exactly these borders.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r".,;:!?#*$%&|"
_PLAIN = re.compile(rf"[{_LETTERS}{_MARKS}]+(?:\n[{_LETTERS}{_MARKS}]+)*")
_PARTS = re.compile(rf"[{_LETTERS}]+|[{_MARKS}]+|\n")


def byte_letters() -> dict[int, str]:
    """The printable character by which byte-level BPE writes each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class SpacesMeet(Exception):
    """A piece is empty or has white space at an end, so a single space is not all that parts it from the next."""


class PieceIds(dict):
    """Ids, as bytes, of text pieces that the tokenizer encodes independently."""

    def __init__(self, tokenizer, prefix: str = "", inner: PieceIds | None = None) -> None:
        self.tokenizer, self.prefix, self.inner = tokenizer, prefix, inner
        self.letters = byte_letters()
        self.model, self.shown_prefix = tokenizer.model, prefix.translate(self.letters)

    def part(self, text: str) -> bytes:
        """The ids of letters or marks alone, after the prefix."""
        if not (text.isascii() and text.isprintable()):
            text = text.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.model.tokenize(self.shown_prefix + text)]).tobytes()

    def whole(self, piece: str) -> bytes:
        """The ids of any piece, from the tokenizer itself."""
        return np.array(self.tokenizer.encode(self.prefix + piece, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if _PLAIN.fullmatch(piece):
            first, *rest = _PARTS.findall(piece)
            if rest:
                inner = self if self.inner is None else self.inner
                found = self[first] + b"".join(map(inner.__getitem__, rest))
            else:
                found = self.part(piece)
        elif piece == "\n" and not self.prefix:
            found = self.part(piece)
        elif not piece or piece[0].isspace() or piece[-1].isspace():
            raise SpacesMeet
        else:
            found = self.whole(piece)
        if len(piece) < 40:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = found
        return found


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str):
    """A function from a text to its ids as bytes, equal to encoding the whole text.

    The tokenizer splits text before a single space, so that pieces are encoded
    once and remembered by the process.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    first = PieceIds(tokenizer)
    later = PieceIds(tokenizer, " ", first)

    def encode(text: str) -> bytes:
        if not text:
            return b""
        try:
            start, *rest = text.split(" ")
            return first[start] + b"".join(map(later.__getitem__, rest))
        except SpacesMeet:
            start, *rest = _SINGLE_SPACE.split(text)
            if not rest:
                return first.whole(start)
            *rest, end = rest  # white space can only be left at the two ends
            return first.whole(start) + b"".join(map(later.__getitem__, rest)) + later.whole(end)

    return encode


class TokenFile:
    """A reader of one file; it loads the two tables and then single frames."""

    def __init__(self, path: str) -> None:
        files, name = opened(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        frames, flags, magic = struct.unpack(_FOOTER, self.file.read_at(9, size - 9))
        if magic != _SEEKABLE_MAGIC or flags != 0x80:
            raise ValueError(f"{path} has no seek table with checksums")
        table = size - 9 - frames * _ENTRY.itemsize
        self.entries = np.frombuffer(self.file.read_at(frames * _ENTRY.itemsize, table), _ENTRY)
        self.ids = np.frombuffer(self.file.read_at(frames * 8, table - 8 - frames * 8), "<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()

    def tokens(self, k: int) -> bytes:
        """The ids of the file's ``k``-th document; raises if its checksum differs."""
        entry = self.entries[k]
        packed = self.file.read_at(int(entry["packed"]), int(self.starts[k]))
        plain = self.unpacker.decompress(packed, max_output_size=int(entry["plain"]))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != entry["check"]:
            raise ValueError(f"document {self.ids[k]}: checksum differs")
        return plain


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def _writer(folder: str, tokenizer_json: str, end_id: int):
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer_json), zstandard.ZstdCompressor(level=1)
        entries, ids, tokens, path, out = [], [], 0, new_file(folder, ".zst"), None
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                if out is None:
                    files, name = opened(path)
                    files.create_dir(name.rsplit("/", 1)[0], recursive=True)
                    out = files.open_output_stream(name, compression=None)
                plain = encode(text.as_py() or "") + end
                packed = packer.compress(plain)
                out.write(packed)
                entries.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
                ids.append(doc_id)
                tokens += len(plain) // 4
        if out is None:
            return
        out.write(_skippable(_IDS_MAGIC, np.array(ids, "<i8").tobytes()))
        table = np.array(entries, _ENTRY).tobytes() + struct.pack(_FOOTER, len(entries), 0x80, _SEEKABLE_MAGIC)
        out.write(_skippable(_TABLE_MAGIC, table))
        out.close()
        yield pa.RecordBatch.from_pydict({"path": [path], "first_id": [ids[0]], "documents": [len(ids)], "tokens": [tokens]})

    return run


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            file, start = TokenFile(row["path"]), row["start"]
            for at in range(0, len(file.ids), 4096):
                ids = file.ids[at : at + 4096]
                counts = file.entries["plain"][at : at + 4096].astype(np.int64) // 4
                starts = start + np.cumsum(counts) - counts
                checks = [zlib.crc32(file.tokens(at + k)) for k in range(len(ids))]
                start += int(counts.sum())
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "start": starts, "n_tokens": counts, "ids_crc32": pa.array(checks, pa.int64())})


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None, end_id: int = 0) -> DataFrame:
    """Encode every text and write the ids in files; return one row per file.

    Columns: ``path, first_id, documents, tokens, start``; ``start`` counts the
    ids in all files before.  Documents are in ascending ``doc_id``, null first
    and stored as the smallest 64-bit integer; rows with equal ids are kept,
    ordered by text.  Every document ends with ``end_id``, so a null or empty
    text is that id alone.  ``folder`` defaults to a fresh one in the session's
    shared folder.  ``tokenizer_file`` is a byte-level BPE file of the
    tokenizers library; strings of special tokens are encoded as it asks.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "token-files")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "path string, first_id bigint, documents bigint, tokens bigint"
    files = kept(ordered.mapInArrow(_writer(folder, tokenizer_json, end_id), schema), "token-file-list")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` per document, from the files themselves.

    ``files`` is what :func:`write_token_files` returns.  ``ids_crc32`` covers
    the document's ids as little-endian 32-bit integers.
    """
    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(_reader, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
