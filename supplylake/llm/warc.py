"""Web archives (WARC) with a two-level capture index.

``write_archive`` stores one gzipped record per page, so that any record can be
read alone.  The index has a line per capture, sorted by a URL key with the
host reversed (``com,example,www)/path``), which puts a domain and its
subdomains side by side.  Lines lie in compressed blocks, and a sparse
directory names the first key of each block.  ``read_archive`` binary-searches
the directory and then reads only the blocks and records that it needs.

Folder layout: ``records/*.warc.gz``, ``index/*.cdx`` (blocks),
``index/*.dir`` (directories) and the Parquet tables ``captures`` and ``parts``.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINES = 1000  # captures in a block of the index
CAPTURES = "key string, page_id long, file string, offset long, length long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def url_key(url: Column) -> Column:
    """The sort key of ``url``: reversed host, then path and query; empty for NULL."""
    rest = F.regexp_replace(url, r"^[^:/?#]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^(?:[^/?#@]*@)?([^/?#:]*)", 1))
    path = F.regexp_extract(rest, r"^[^/?#]*([^#]*)", 1)
    return F.coalesce(F.concat(F.concat_ws(",", F.reverse(F.split(host, r"\."))), F.lit(")"), path), F.lit(""))


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder on any store Arrow reads, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves out the body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    head += [
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    """The fields of a record that ``_record`` made."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][len("<urn:page:") : -1]) if name in fields else None
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": page("WARC-Record-ID"),
        "url": url and re.sub(r"%([0-9A-F]{2})", lambda c: chr(int(c[1], 16)) if int(c[1], 16) < 128 else c[0], url),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": body if fields["WARC-Type"] == "response" else None,
    }


def _revisits(pages: DataFrame) -> DataFrame:
    """Pages whose payload a page with a larger id holds too: ``page_id`` and ``refers_to``."""
    digests = pages.select("page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    repeated = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    return digests.join(repeated.where("n > 1"), "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files with their index into a new ``folder``.

    Of pages with equal payloads, the one with the largest ``page_id`` is a
    response record and the others are revisits of it.  A NULL ``html`` is an
    empty payload, and a page without a URL has the empty key.  Rows without a
    ``page_id`` can't be addressed and raise an error; rows that repeat one are
    each a record.  Other columns are
    ignored.  ``folder`` must lie on storage that all executors share.

    A file is named by the task attempt that wrote it, and the index names only
    files of attempts that ended well, so a lost executor leaves no bad entry.
    """
    spark = pages.sparkSession
    target, root = _open(folder)
    for name in ("records", "index"):
        target.create_dir(f"{root}/{name}")

    def write_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = _open(folder)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{place}/records/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for key, page_id, url, html, refers_to in batch.itertuples(index=False):
                    member = gzip.compress(_record(int(page_id), url, html, None if refers_to == page_id else int(refers_to)), 6, mtime=0)
                    out.write(member)
                    rows.append((key, page_id, name, offset, len(member)))
                    offset += len(member)
                yield pd.DataFrame(rows, columns=["key", "page_id", "file", "offset", "length"])

    plain = pages.select("page_id", "url", "html")
    records = plain.join(_revisits(plain), "page_id", "left").select(
        url_key(F.col("url")).alias("key"),
        F.coalesce("page_id", F.raise_error(F.lit("a page has no page_id")).cast("long")).alias("page_id"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("html"),
        F.coalesce("refers_to", "page_id").alias("refers_to"),  # a response names itself: with NULLs, pandas would round large ids
    )
    records.mapInPandas(write_records, CAPTURES).write.parquet(f"{folder}/captures")

    def write_index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = _open(folder)
        name, offset, directory, lines = uuid.uuid4().hex, 0, [], []
        with store.open_output_stream(f"{place}/index/{name}.cdx", compression=None) as out:

            def block(lines: list[tuple]) -> int:
                data = zlib.compress("\n".join(json.dumps(line) for line in lines).encode())
                out.write(data)
                directory.append((lines[0][0], offset, len(data)))
                return len(data)

            for batch in batches:
                lines += batch.itertuples(index=False, name=None)
                while len(lines) >= LINES:
                    offset += block(lines[:LINES])
                    del lines[:LINES]
            if lines:
                block(lines)
        if directory:
            with store.open_output_stream(f"{place}/index/{name}.dir", compression=None) as out:
                out.write(json.dumps(directory).encode())
            yield pd.DataFrame({"part": [name], "blocks": [len(directory)]})

    captures = spark.read.schema(CAPTURES).parquet(f"{folder}/captures")
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInPandas(write_index, "part string, blocks long").write.parquet(f"{folder}/parts")


def read_archive(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """The records of ``folder`` whose URL key starts with ``prefix``, one row each.

    A prefix such as ``com,example`` finds a domain with its subdomains, and
    the empty one finds everything.  Columns: ``page_id``, ``url``,
    ``record_type``, ``refers_to`` (the page that a revisit repeats),
    ``payload_bytes`` and ``payload_digest`` of the full payload, and
    ``payload``, which is NULL for a revisit.
    """

    def find_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = _open(folder)
        for batch in batches:
            for part in batch.part:
                with store.open_input_file(f"{place}/index/{part}.dir") as file:
                    directory = json.loads(file.read())
                firsts = [line[0].encode() for line in directory]
                # the block before the first match can end with matches too
                start = max(0, bisect.bisect_left(firsts, prefix.encode()) - 1)
                end = bisect.bisect_left(firsts, prefix.encode() + b"\xff") if prefix else len(firsts)
                found = directory[start:end]
                yield pd.DataFrame(
                    {"part": part, "offset": [x[1] for x in found], "length": [x[2] for x in found]}
                ).astype({"part": str, "offset": "int64", "length": "int64"})

    def read_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = _open(folder)
        for batch in batches:
            for part, offset, length in batch.itertuples(index=False):
                with store.open_input_file(f"{place}/index/{part}.cdx") as file:
                    lines = zlib.decompress(file.read_at(length, offset)).decode().split("\n")
                rows = [row for row in map(json.loads, lines) if row[0].startswith(prefix)]
                yield pd.DataFrame(rows, columns=["key", "page_id", "file", "offset", "length"])

    def read_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = _open(folder)
        for batch in batches:
            for name, captures in batch.groupby("file"):
                with store.open_input_file(f"{place}/records/{name}") as file:
                    rows = [
                        _parse(gzip.decompress(file.read_at(length, offset)))
                        for offset, length in zip(captures.offset, captures.length)
                    ]
                yield pd.DataFrame(rows, dtype=object)  # keeps large ids beside NULLs exact

    parts = spark.read.schema("part string, blocks long").parquet(f"{folder}/parts")
    blocks = parts.mapInPandas(find_blocks, "part string, offset long, length long").repartition("part", "offset")
    captures = blocks.mapInPandas(read_blocks, CAPTURES)
    return captures.repartition("file", F.floor(F.col("offset") / (8 << 20))).mapInPandas(read_records, RECORDS)
