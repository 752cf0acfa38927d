"""WARC archives with a two-level capture index.

Pages are written as WARC/1.1 records, each compressed by itself. Of pages with equal payloads one is
stored as a response, and the others as revisits that refer to it.

The index lists every capture under its URL key, the host reversed so that pages of a site lie together.
Its lines are sorted and cut into compressed blocks. Each index file ends in a directory of its
blocks' first keys, and a short list names the first key of every index file. A lookup finds its file in the
list and its block in the directory by binary search, reads that block, and then reads just the
record's range from the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundusflow.llm.common import stored
from fundusflow.llm.exact_dedup import merge_runs
from fundusflow.session import work_dir
from fundusflow.sources.storage import open_filesystem, qualified

BLOCK_LINES = 1000
#: Stands for a missing page id, in the index only.
NO_ID = -(1 << 63)
PAGE_URI = "urn:page:"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, then path and query; no scheme, user, fragment or leading www."""
    rest = re.sub(r"^[A-Za-z][\w+.-]*://", "", url or "").partition("#")[0]
    host, slash, path = rest.partition("/")
    if not slash:
        host, mark, path = rest.partition("?")
        path = mark + path
    host = re.sub(r"^www\d*\.", "", host.rpartition("@")[2].lower())
    key = ",".join(reversed(host.split("."))) + ")" + slash + path
    return re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", key)


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_copy: bool, date: str) -> bytes:
    """One compressed record. A revisit holds the HTTP header, with the payload's length, but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = "" if page_id is None else page_id
    fields = {
        "WARC-Type": "revisit" if is_copy else "response",
        "WARC-Record-ID": f"<{PAGE_URI}{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or f"{PAGE_URI}{name}"),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if is_copy:
        fields["WARC-Refers-To"] = f"<{PAGE_URI}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    block = http if is_copy else http + payload
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> dict:
    """Header fields and payload of a compressed record; the payload is None for revisits."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])

    def page(uri: str | None) -> int | None:
        number = (uri or "").strip("<>").removeprefix(PAGE_URI)
        return int(number) if number else None

    return {
        "page_id": page(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "payload_bytes": length,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": page(fields.get("WARC-Refers-To")),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2026-01-01T00:00:00Z", file_bytes: int = 1 << 30) -> DataFrame:
    """Write a record per row of ``page_id, url, html`` and return the captures: ``key, page_id, path, offset, length``.

    A null html is an empty payload, and equals other empty ones. Of equal payloads the largest ``page_id`` is the
    response; rows that repeat it are responses too. A file that a lost task left behind is in no capture.
    """
    spark = pages.sparkSession
    root = qualified(spark, folder or work_dir(spark, "archives"))
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
        F.unhex(F.sha2(html, 256)).alias("sha256"), F.octet_length(html).alias("n_bytes"),
    )
    kept = merge_runs(rows, ["sha256", "n_bytes"], "page_id", keep="largest").select("page_id", "url", "html", "keep_id")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_filesystem(root)
        files.create_dir(base, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            lines = []
            for row in batch.to_pylist():
                if out is None or offset >= file_bytes:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                page_id, keep_id = row["page_id"], row["keep_id"]
                data = make_record(page_id, row["url"], row["html"].encode(), keep_id, page_id != keep_id, date)
                out.write(data)
                lines.append((url_key(row["url"]), NO_ID if page_id is None else page_id, f"{root}/{name}", offset, len(data)))
                offset += len(data)
            yield pa.RecordBatch.from_pylist([dict(zip(CAPTURE.names, line, strict=True)) for line in lines], CAPTURE)
        if out:
            out.close()

    return stored(kept.mapInArrow(write, "key string, page_id long, path string, offset long, length long"), "captures")


CAPTURE = pa.schema(
    [("key", pa.string()), ("page_id", pa.int64()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
)


def write_index(captures: DataFrame, folder: str | None = None) -> list[tuple[str, int, str]]:
    """Write the sorted index and return the first key, first page id and path of each index file, in order."""
    root = qualified(captures.sparkSession, folder or work_dir(captures.sparkSession, "index"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (list(row.values()) for batch in batches for row in batch.to_pylist())
        if (first := next(lines, None)) is None:
            return
        files, base = open_filesystem(root)
        files.create_dir(base, recursive=True)
        name, directory, offset, block = f"{uuid.uuid4().hex}.index", [], 0, [first]
        with files.open_output_stream(f"{base}/{name}", compression=None) as out:
            while block:
                while len(block) < BLOCK_LINES and (line := next(lines, None)):
                    block.append(line)
                data = zlib.compress(json.dumps(block).encode())
                directory.append([block[0][:2], offset, len(data)])
                out.write(data)
                offset += len(data)
                block = [line] if (line := next(lines, None)) else []
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + len(data).to_bytes(8, "little"))
        yield pa.RecordBatch.from_pydict({"key": [first[0]], "page_id": [first[1]], "path": [f"{root}/{name}"]})

    ordered = captures.select(*CAPTURE.names).repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    written = stored(ordered.mapInArrow(write, "key string, page_id long, path string"), "index-files")
    return [tuple(row) for row in written.orderBy("key", "page_id").collect()]


class IndexFile:
    """Binary search in one index file."""

    def __init__(self, uri: str):
        files, path = open_filesystem(uri)
        self.file = files.open_input_file(path)
        end = self.file.size()
        length = int.from_bytes(self.file.read_at(8, end - 8), "little")
        self.directory = json.loads(zlib.decompress(self.file.read_at(length, end - 8 - length)))
        self.first = [entry[0] for entry in self.directory]
        self.number, self.lines = -1, []

    def block(self, number: int) -> list[list]:
        if number != self.number:
            _, offset, length = self.directory[number]
            self.number, self.lines = number, json.loads(zlib.decompress(self.file.read_at(length, offset)))
        return self.lines

    def find(self, key: str, page_id: int) -> Iterator[list]:
        """The captures of a page; they may begin in one block and go on in the next."""
        wanted = [key, page_id]
        for number in range(max(0, bisect_left(self.first, wanted) - 1), bisect_right(self.first, wanted)):
            lines = self.block(number)
            at = bisect_left(lines, wanted, key=lambda line: line[:2])
            while at < len(lines) and lines[at][:2] == wanted:
                yield lines[at]
                at += 1


def read_captures(lookups: DataFrame, index: list[tuple[str, int, str]]) -> DataFrame:
    """Look pages (``url, page_id``) up in the index and read their records.

    Returns ``page_id, record_type, payload_bytes, payload_digest, refers_to`` for every capture found. A response's digest and
    length are checked against its payload.
    """
    paths = [path for *_, path in index]
    first = [tuple(entry[:2]) for entry in index]

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(url_key(r["url"]), NO_ID if r["page_id"] is None else r["page_id"]) for r in batch.to_pylist()]
            # A page's captures may begin in one index file and go on in the next.
            found = [
                {"file": number, "key": row[0], "page_id": row[1]}
                for row in rows
                for number in range(max(0, bisect_left(first, row) - 1), bisect_right(first, row))
            ]
            kinds = pa.schema([("file", pa.int32()), ("key", pa.string()), ("page_id", pa.int64())])
            yield pa.RecordBatch.from_pylist(found, kinds)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, index_file, archives = -1, None, {}
        for batch in batches:
            records = []
            for row in batch.to_pylist():
                if row["file"] != number:
                    number, index_file = row["file"], IndexFile(paths[row["file"]])
                for *_, path, offset, length in index_file.find(row["key"], row["page_id"]):
                    if path not in archives:
                        if len(archives) >= 200:
                            archives.clear()
                        files, place = open_filesystem(path)
                        archives[path] = files.open_input_file(place)
                    record = parse_record(archives[path].read_at(length, offset))
                    payload = record.pop("payload")
                    if payload is not None:
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if (digest, len(payload)) != (record["payload_digest"], record["payload_bytes"]):
                            raise ValueError(f"damaged record at {offset} of {path}")
                    records.append(record)
            yield pa.RecordBatch.from_pylist(records, RECORD)

    wanted = lookups.select("url", F.col("page_id").cast("long").alias("page_id")).distinct()
    routed = wanted.mapInArrow(route, "file int, key string, page_id long").distinct()
    return (
        routed.repartitionByRange("file", "key", "page_id")
        .sortWithinPartitions("file", "key", "page_id")
        .mapInArrow(read, "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long")
    )


RECORD = pa.schema(
    [("page_id", pa.int64()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())]
)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives, index them, and read every page back through the index."""
    return read_captures(pages, write_index(write_archives(pages)))
