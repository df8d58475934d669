"""WARC archives in which repeated payloads are stored once.

Only headers are shuffled by payload digest: the smallest page id of each
digest keeps the response, the others become revisit records that refer to it
(WARC 1.1, profile identical-payload-digest).  Each task writes one archive of
gzipped records with fresh headers.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.storage import kept, new_file, opened
from weftgraph.session import scratch_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCK = 1 << 20


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, kind: str) -> str:
    """The same page and kind always have the same record id."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{kind}')}>"


def _header_value(text: str) -> str:
    """A value that cannot end its header line; other characters stay."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, first_url: str | None, date: str) -> bytes:
    """One gzipped WARC record: a response, or a revisit if it refers to a page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id(page_id, kind),
        "WARC-Date": date,
        "WARC-Target-URI": _header_value(url or ""),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Page-ID": "" if page_id is None else str(page_id),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {
            "WARC-Profile": PROFILE,
            "WARC-Refers-To": record_id(refers_to, "response"),
            "WARC-Refers-To-Target-URI": _header_value(first_url or ""),
            "WARC-Refers-To-Page-ID": str(refers_to),
        }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a gzipped archive, read in blocks."""
    files, name = opened(path)
    with files.open_input_stream(name, compression=None) as stream:
        data = stream.read(_BLOCK)
        while data:
            unpacker, parts = zlib.decompressobj(31), []
            while data and not unpacker.eof:
                parts.append(unpacker.decompress(data))
                data = unpacker.unused_data or (b"" if unpacker.eof else stream.read(_BLOCK))
            if not unpacker.eof:
                raise ValueError(f"{path} ends within a record")
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            lines = head.decode().split("\r\n")[1:]
            headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
            yield headers, block[: int(headers["Content-Length"])]
            data = data or stream.read(_BLOCK)


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, n = new_file(folder, ".warc.gz"), None, 0
        for batch in batches:
            columns = [batch[c] for c in ("page_id", "url", "payload", "refers_to", "first_url")]
            for row in zip(*columns, strict=True):
                if out is None:
                    files, name = opened(path)
                    files.create_dir(name.rsplit("/", 1)[0], recursive=True)
                    out = files.open_output_stream(name, compression=None)
                page_id, url, payload, refers_to, first_url = (v.as_py() for v in row)
                out.write(record(page_id, url, payload or b"", refers_to, first_url, date))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return run


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        for path in batch["path"].to_pylist():
            rows = []
            for headers, block in records(path):
                http, _, payload = block.partition(b"\r\n\r\n")
                digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(re.search(rb"Content-Length: (\d+)", http)[1])
                if headers["WARC-Type"] == "response" and (sha1_base32(payload) != digest or len(payload) != size):
                    raise ValueError(f"{path}: the payload of {headers['WARC-Record-ID']} differs from its digest")
                page, first = headers["WARC-Page-ID"], headers.get("WARC-Refers-To-Page-ID")
                rows.append((int(page) if page else None, size, digest, headers["WARC-Type"], int(first) if first else None))
                if len(rows) == 4096:
                    yield table(rows)
                    rows = []
            yield table(rows)


def write_archives(pages: DataFrame, least_bytes: int = 0, folder: str | None = None) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html); return ``path, records`` per archive.

    The payload is the html in UTF-8, empty for null.  Of rows with equal
    payloads of at least ``least_bytes`` bytes, those with the smallest page_id
    are responses and the others revisits; smaller payloads are all responses.
    A null page_id is a revisit if another page has the payload, else a
    response.  ``folder`` defaults to a fresh one in the session's shared folder.
    """
    folder = folder or scratch_path(pages.sparkSession, "warc")
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b"")).alias("payload"),
    )
    digest = F.unhex(F.sha1("payload")).alias("digest")
    headers = rows.where(F.length("payload") >= least_bytes).select("page_id", "url", digest)
    repeated = headers.groupBy("digest").agg(
        F.min_by("url", "page_id").alias("first_url"), F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")
    ).where("n > 1 and refers_to is not null")
    repeated = kept(repeated.drop("n"), "repeated-payloads")
    # Written first, so that Spark can split a digest that very many pages share.
    revisits = kept(
        headers.join(repeated, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select("page_id", "digest", "refers_to", "first_url").distinct(),
        "revisits",
    )
    same = F.col("p.page_id").eqNullSafe(F.col("r.page_id")) & (F.col("p.digest") == F.col("r.digest"))
    planned = rows.withColumn("digest", F.unhex(F.sha1("payload"))).alias("p").join(revisits.alias("r"), same, "left")
    planned = planned.select("p.page_id", "url", "payload", "refers_to", "first_url")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return kept(planned.mapInArrow(_writer(folder, date), "path string, records bigint"), "warc-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` per record.

    Every response's payload is checked against its digest; a revisit states
    the size and digest of the payload it leaves out.
    """
    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(
        _reader, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    )
