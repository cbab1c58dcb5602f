"""WARC archives of web pages: writing with revisit records, and a sequential reader.

Every record is a gzip member of its own, so a reader can start at any
record.  The reader inflates the stream piece by piece, takes the block's
size from ``Content-Length`` and verifies its digest; it never holds more than
one record.  Of pages with equal payloads from ``min_revisit_bytes`` on, that with
the largest page id is stored as a response, and the others are revisit
records that refer to it and repeat its payload digest, without the payload.
If several pages share that id, one of them is the response.

Null payloads count as empty.  Pages with a null id are stored without
``X-Page-Id`` and are never referred to; if all pages of a group lack an id, each
of them is a response.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.llm.storage import if_small, new_file, one_per_task, open_file
from storeloom.sources.sinks import run_folder, stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _lines(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def record(kind: str, url: str | None, date: str, payload: bytes, page_id: int | None, refers_to: int | None) -> bytes:
    """One record as a gzip member; ``payload`` is left out of a revisit."""
    http = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if kind == "revisit" else http + payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url is not None else None,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "WARC-Profile": REVISIT_PROFILE if kind == "revisit" else None,
        "X-Page-Id": page_id,
        "X-Refers-To-Page-Id": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(_lines("WARC/1.1", fields) + block + b"\r\n\r\n") + member.flush()


def _inflated(source) -> Iterator[bytes]:
    """Uncompressed pieces of a file of gzip members."""
    member, data = zlib.decompressobj(31), b""
    while data or (data := source.read(READ_BYTES)):
        yield member.decompress(data)
        data = member.unused_data
        if member.eof:
            member = zlib.decompressobj(31)


class _Stream:
    """Reads up to a mark or a number of bytes from inflated pieces."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held = pieces, bytearray()

    def _more(self) -> bool:
        piece = next(self.pieces, None)
        self.held += piece or b""
        return piece is not None

    def take(self, size: int) -> bytes:
        while len(self.held) < size:
            if not self._more():
                raise ValueError("the archive ends within a record")
        out = bytes(self.held[:size])
        del self.held[:size]
        return out

    def head(self) -> dict[str, str] | None:
        """Header fields in lower case up to the empty line; None at the end of the file."""
        while (end := self.held.find(b"\r\n\r\n")) < 0:
            if not self._more():
                if self.held.strip():
                    raise ValueError("the archive ends within a header")
                return None
        lines = self.take(end + 4).decode().split("\r\n")
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:] if line)}


def read_records(source) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(record fields, HTTP fields, payload) of each record; a wrong digest raises ValueError."""
    stream = _Stream(_inflated(source))
    while (fields := stream.head()) is not None:
        block = stream.take(int(fields["content-length"]))
        stream.take(4)
        if fields.get("warc-block-digest", _digest(block)) != _digest(block):
            raise ValueError(f"block digest of {fields.get('warc-record-id')} does not match")
        head, _, payload = block.partition(b"\r\n\r\n")
        http = dict(line.lower().split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
        if fields["warc-type"] == "response" and fields.get("warc-payload-digest", _digest(payload)) != _digest(payload):
            raise ValueError(f"payload digest of {fields.get('warc-record-id')} does not match")
        yield fields, http, payload


def _with_kinds(pages: DataFrame, least: int, folder: str) -> DataFrame:
    """Add ``target``: for revisits, the id of the page that holds the payload."""
    rows = pages.withColumn("digest", F.unhex(F.sha1("payload"))).withColumn("row", F.monotonically_increasing_id())
    named = F.col("page_id").isNotNull()
    groups = rows.where(F.length("payload") >= least).groupBy("digest").agg(
        F.max(F.when(named, F.struct("page_id", "row"))).alias("last"),
        F.max(F.when(named, F.struct("page_id", (-F.col("row")).alias("row")))).alias("first"),
        F.count("*").alias("n"),
    )
    one_of_many = F.when(F.col("last.row") != -F.col("first.row"), F.col("last.row")).alias("response")
    repeated = stored(
        groups.where("n > 1 and last is not null").select("digest", F.col("last.page_id").alias("largest"), one_of_many),
        f"{folder}/repeated",
    )
    is_response = F.col("page_id").eqNullSafe(F.col("largest")) & F.coalesce(F.col("row") == F.col("response"), F.lit(True))
    return rows.join(if_small(repeated, 80), "digest", "left").withColumn("target", F.when(~is_response, F.col("largest")))


def write_archives(
    pages: DataFrame, date: str, min_revisit_bytes: int = 1000,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Write all pages as ``.warc.gz`` files in a new shared folder; returns their stored list (path, records)."""
    folder = run_folder(pages.sparkSession, "warc")
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"),
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = filter(len, batches)
        if (first := next(batches, None)) is None:
            return
        path, records = f"{folder}/archives/{uuid4().hex}.warc.gz", 0
        with new_file(path) as out:
            for batch in chain([first], batches):
                for row in batch.astype({"page_id": "Int64", "target": "Int64"}).itertuples(index=False):
                    page_id = None if row.page_id is pd.NA else int(row.page_id)
                    target = None if row.target is pd.NA else int(row.target)
                    kind = "response" if target is None else "revisit"
                    out.write(record(kind, row.url, date, row.payload, page_id, target))
                records += len(batch)
        yield pd.DataFrame({"path": [path], "records": [records]})

    kinds = _with_kinds(rows, min_revisit_bytes, folder).select("page_id", "url", "payload", "target")
    return stored(kinds.mapInPandas(run, "path string, records long"), f"{folder}/list")


def read_archives(files: DataFrame) -> DataFrame:
    """One row per record of the listed archives, with the digest and size of the full payload."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows = []
                with open_file(path) as source:
                    for fields, http, payload in read_records(source):
                        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                        number = (fields.get("x-page-id"), fields.get("x-refers-to-page-id"))
                        page_id, target = (None if x is None else int(x) for x in number)
                        size = int(http["content-length"])
                        rows.append((page_id, size, digest, fields["warc-type"], target, fields.get("warc-target-uri")))
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    paths = files.select("path").toPandas()
    return one_per_task(files.sparkSession, paths, "path string").mapInPandas(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    )
