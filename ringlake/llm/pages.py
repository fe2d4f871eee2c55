"""WARC archives of web pages with a two-level capture index.

Pages are written as gzipped WARC records, several archives at a time; a page
whose payload another page already holds becomes a revisit record.  The index
has one line per capture, sorted by reversed-host URL key and page, and stored in
compressed blocks.  Each index file ends with a sparse directory of its blocks'
first lines.  A lookup binary-searches the files' ranges and the directory, range-reads
one block, finds its lines there and range-reads the records.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.llm.common import text_or_empty
from ringlake.llm.files import locate, make_folder
from ringlake.session import checkpoint_dir

BLOCK_LINES = 3000
_CAPTURED = "2024-01-01T00:00:00Z"
_CAPTURE = "url_key string, page_id long, url string, digest string, file string, offset long, length long"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: str | None) -> str:
    """Sort key that keeps a site's pages together: ``com,example)/path?query``."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port and parts.port not in (80, 443) else ""
    except ValueError:
        return (url or "").strip().lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, payload_digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record as a gzip member; a revisit leaves the payload out."""
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {_CAPTURED}",
            f"WARC-Payload-Digest: sha1:{payload_digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
        payload = b""
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return b"".join([packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + http), packer.compress(payload),
                     packer.compress(b"\r\n\r\n"), packer.flush()])


def _number(name: str | None) -> int | None:
    found = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(found) if found.lstrip("-").isdigit() else None


def parse(member: bytes) -> dict:
    """The page of one record; a response's length and digest come from its payload."""
    head, body = member.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = body[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    revisit = fields["WARC-Type"] == "revisit"
    length = int(http.rsplit(b"Content-Length: ", 1)[1]) if revisit else len(payload)
    return {"page_id": _number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "payload": None if revisit else payload, "payload_bytes": length,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
            "record_type": fields["WARC-Type"], "refers_to": _number(fields.get("WARC-Refers-To"))}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_revisit_bytes: int = 0) -> DataFrame:
    """Write every page as a record under ``folder``; returns the captures, one row per page.

    ``folder`` must be one that all workers reach, as a path or URI.  Among equal payloads of at
    least ``least_revisit_bytes`` bytes the page with the largest id is the response and the others
    revisit it; without ids all are responses.  A null page has an empty payload.  A retried task
    writes archives of new names, and the captures name only those of the attempt that counted.
    """
    spark = pages.sparkSession
    checkpoint_dir(spark)
    make_folder(folder)
    html = text_or_empty(html_col)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("html"))
    same = [F.sha1("html").alias("sha1"), F.octet_length("html").alias("bytes")]
    held = (rows.select("page_id", *same).where(F.col("bytes") >= least_revisit_bytes).groupBy("sha1", "bytes")
            .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # checkpointed, so that Spark may deal the pages of one payload to several tasks of the join
    joined = rows.select("*", *same).join(held.checkpoint().hint("shuffle_hash"), ["sha1", "bytes"], "left")
    refers_to = F.when(F.col("page_id") != F.col("holder"), F.col("holder"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, stream, offset = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if stream is None and len(batch):
                system, path = locate(name)
                stream = system.open_output_stream(path, compression=None)
            captures = []
            for page_id, url, text, sha1, other in batch.itertuples(index=False):
                number = None if pd.isna(page_id) else int(page_id)
                name32 = base64.b32encode(bytes.fromhex(sha1)).decode()
                packed = record(number, url, text.encode(), name32, None if pd.isna(other) else int(other))
                stream.write(packed)
                captures.append((url_key(url), number, url, name32, name, offset, len(packed)))
                offset += len(packed)
            yield pd.DataFrame(captures, columns=[c.split()[0] for c in _CAPTURE.split(", ")]).astype({"page_id": "Int64"})
        if stream is not None:
            stream.close()

    return joined.select("page_id", "url", "html", "sha1", refers_to.alias("refers_to")).mapInPandas(
        write, _CAPTURE).checkpoint()


def read_records(captures: DataFrame) -> DataFrame:
    """The records that index lines name, parsed again: one range read each, in file order."""
    columns = [c.split()[0] for c in _RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, stream = None, None
        for batch in batches:
            rows = []
            for file, offset, length in batch.itertuples(index=False):
                if file != name:
                    system, path = locate(file)
                    name, stream = file, system.open_input_file(path)
                found = parse(gzip.decompress(stream.read_at(length, offset)))
                rows.append([found[c] for c in columns])
            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    n = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = captures.select("file", "offset", "length").repartitionByRange(n, "file", "offset")
    return placed.sortWithinPartitions("file", "offset").mapInPandas(read, _RECORD)


def _place(key: str, page_id: int | float | None) -> tuple:
    """A capture's place in the order of the index: by URL key, then by page, those without id first."""
    return (key, page_id is not None, page_id or 0)


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Write the captures as sorted, compressed blocks; returns one row per index file, with
    its first and last capture and the place of its directory."""
    n = max(1, int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # many captures of one key spread over partitions by page
    ordered = captures.repartitionByRange(n, "url_key", "page_id").sortWithinPartitions("url_key", "page_id")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, stream, offset, lines, blocks = f"{folder}/captures-{uuid.uuid4().hex}.idx.gz", None, 0, [], []

        def append(rows: list) -> tuple[int, int]:
            nonlocal offset, stream
            if stream is None:
                system, path = locate(name)
                stream = system.open_output_stream(path, compression=None)
            packed = gzip.compress("\n".join(map(json.dumps, rows)).encode(), 6)
            stream.write(packed)
            offset += len(packed)
            return offset - len(packed), len(packed)

        for batch in batches:
            for line in batch.astype({"page_id": object}).where(batch.notna(), None).to_dict("records"):
                if len(lines) == block_lines:
                    blocks.append([lines[0]["url_key"], lines[0]["page_id"], *append(lines)])
                    lines = []
                lines.append(line)
        if lines:
            blocks.append([lines[0]["url_key"], lines[0]["page_id"], *append(lines)])
            at, length = append(blocks)
            stream.close()
            ends = [json.dumps(end) for end in (blocks[0][:2], [lines[-1]["url_key"], lines[-1]["page_id"]])]
            yield pd.DataFrame([(*ends, name, at, length)], columns=["first", "last", "file", "offset", "length"])

    return ordered.mapInPandas(write, "first string, last string, file string, offset long, length long").checkpoint()


def _lines(name: str, offset: int, length: int) -> list:
    return [json.loads(line) for line in gzip.decompress(_range(name, offset, length)).splitlines()]


def _range(name: str, offset: int, length: int) -> bytes:
    system, path = locate(name)
    with system.open_input_file(path) as stream:
        return stream.read_at(length, offset)


class CaptureIndex:
    """Lookups in the index, given the rows of its files.  One directory and one block are kept in
    memory, so that sorted lookups read each once."""

    def __init__(self, files: list) -> None:
        self._files = sorted((_place(*json.loads(first)), _place(*json.loads(last)), file, offset, length)
                             for first, last, file, offset, length in files)
        self._ends = [last for _, last, *_ in self._files]
        self._directory = lru_cache(1)(_lines)
        self._block = lru_cache(1)(_lines)

    def captures(self, low: tuple, high: tuple) -> Iterator[dict]:
        """The index lines from one place to another, both included."""
        for first, _, file, offset, length in self._files[bisect.bisect_left(self._ends, low):]:
            if first > high:
                return
            blocks = self._directory(file, offset, length)
            # equal places may reach over several blocks
            at = max(0, bisect.bisect_left(blocks, low, key=lambda block: _place(*block[:2])) - 1)
            for key, page_id, start, size in blocks[at:]:
                if _place(key, page_id) > high:
                    return
                lines = self._block(file, start, size)
                for line in lines[bisect.bisect_left(lines, low, key=lambda line: _place(line["url_key"], line["page_id"])):]:
                    if _place(line["url_key"], line["page_id"]) > high:
                        return
                    yield line

    def pages(self, url: str) -> list[dict]:
        """The captured pages of a URL, by page id, with the payload of each (a revisit has none)."""
        key = url_key(url)
        found = [parse(gzip.decompress(_range(line["file"], line["offset"], line["length"])))
                 for line in self.captures((key, False, 0), (key, True, float("inf")))]
        return sorted(found, key=lambda page: (page["page_id"] is None, page["page_id"]))


def find_captures(wanted: DataFrame, files: DataFrame) -> DataFrame:
    """Look up pages (``url_key``, ``page_id``) in the index and return their lines, those of a repeated page once.

    Tasks look up neighbouring pages in order.  Each holds the ranges of all index files, of
    which there are as many as shuffle partitions.
    """
    ranges = [tuple(row) for row in files.collect()]
    columns = [c.split()[0] for c in _CAPTURE.split(", ")]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, last = CaptureIndex(ranges), None
        for batch in batches:
            found = []
            for key, page_id in batch.itertuples(index=False):
                place = _place(key, None if page_id is None else int(page_id))
                if place != last:
                    found += index.captures(place, place)
                last = place
            yield pd.DataFrame(found, columns=columns).astype({"page_id": "Int64"})

    n = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = wanted.repartitionByRange(n, "url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return ordered.select("url_key", F.col("page_id").cast("string")).mapInPandas(search, _CAPTURE)
