"""Web pages as WARC records in ZIP packages, and a reader that fetches records from them by range.

A package holds two stored members: the records, each compressed on its own, and an index with the place of
every record.  The reader finds both through the package's central directory (with the ZIP64 fields of large
packages) and then reads single records; nothing is unpacked to disk.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arthrolink.llm.stages import Stages
from arthrolink.llm.workers import map_batches
from arthrolink.sources.tables import new_run_dir

PACKAGE_BYTES = 64 << 20
LEAST_SHARED_BYTES = 100
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.txt"
FOUND = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, written: str) -> bytes:
    """One WARC record with an HTTP response; a revisit has the HTTP header alone and names the first response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    address = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": written,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        header |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in header.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    """page_id, payload_bytes, payload_digest, record_type and refers_to; a response's payload must match its digest."""
    head, block = data.split(b"\r\n\r\n", 1)
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(header["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = header["WARC-Payload-Digest"].removeprefix("sha256:")
    if header["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {header['WARC-Record-ID']}: the payload differs from its digest")

    def page(name: str) -> int | None:
        value = header.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(value) if value else None

    return page("WARC-Record-ID"), size, digest, header["WARC-Type"], page("WARC-Refers-To")


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) under ``folder`` and return the packages' paths and record counts.

    Of equal payloads of at least 100 bytes the one with the smallest page_id is a response and the others
    revisit it.  Null html is an empty payload.  A page without page_id is always a response.  Each attempt of
    a task writes packages of its own and only those of the finished one are returned; run it once, and keep
    the result.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    digests = pages.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).where("page_id is not null").select("page_id", F.sha2("payload", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(firsts, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()
    written = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to")), strict=True))
        row = next(rows, None)
        while row:
            name, index, size = f"{uuid.uuid4().hex}.zip", [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while row and size < PACKAGE_BYTES:
                        page_id, url, payload, refers_to = (x.as_py() for x in row)
                        data = gzip.compress(record(page_id, url, payload, hashlib.sha256(payload).hexdigest(), refers_to, written), 6, mtime=0)
                        member.write(data)
                        index.append(f"{size} {len(data)}\n")
                        size += len(data)
                        row = next(rows, None)
                package.writestr(INDEX, "".join(index))
            yield pa.record_batch({"package": pa.array([name]), "records": pa.array([len(index)], pa.int64())})

    return map_batches(pages.join(revisits, "page_id", "left").select("page_id", "url", "payload", "refers_to"), write, "package string, records long")


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member begins in a ZIP package, and its size."""
    file.seek(0, 2)
    total = file.tell()
    tail_at = max(0, total - 65_557)  # the end record and the longest comment
    tail = file.read_at(total - tail_at, tail_at)
    end = tail.rindex(b"PK\x05\x06")
    count, size, at = struct.unpack_from("<H2I", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (size, at):
        (end64,) = struct.unpack_from("<Q", tail, end - 20 + 8)  # the locator stands right before the end record
        count, size, at = struct.unpack_from("<3Q", file.read_at(56, end64), 32)
    directory, place, found = file.read_at(size, at), 0, {}
    for _ in range(count):
        method, packed, plain, name_size, extra_size, comment_size, start = struct.unpack_from("<H8x2I3H8xI", directory, place + 10)
        name = directory[place + 46 : place + 46 + name_size].decode()
        extra = directory[place + 46 + name_size : place + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<2H", extra)
            if kind == 1:  # 64-bit values of the fields that are full, in this order
                large = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                plain, packed, start = (next(large) if x == 0xFFFFFFFF else x for x in (plain, packed, start))
            extra = extra[4 + length :]
        if method != 0:
            raise ValueError(f"{name} is compressed in its package and can't be read by range")
        local_name, local_extra = struct.unpack("<2H", file.read_at(4, start + 26))
        found[name] = start + 30 + local_name + local_extra, packed
        place += 46 + name_size + extra_size + comment_size
    return found


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of the packages: page_id, payload_bytes, payload_digest, record_type and refers_to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        names = [part.split(" ")[0] for part in FOUND.split(", ")]
        for batch in batches:
            for name in batch.column("package").to_pylist():
                with store.open_input_file(f"{root}/{name}") as file:
                    places = members(file)
                    first, _ = places[RECORDS]
                    index_at, index_size = places[INDEX]
                    rows = []
                    for line in file.read_at(index_size, index_at).decode().splitlines():
                        at, size = map(int, line.split())
                        rows.append(parse_record(gzip.decompress(file.read_at(size, first + at))))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return map_batches(packages, read, FOUND)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return the catalogue of the archives as read back, each payload checked."""
    folder = new_run_dir(spark, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    packages = Stages(spark, "archive-list").keep("packages", write_packages(spark.read.parquet(f"{data_dir}/pages.parquet"), folder))
    return read_packages(packages.repartition(max(1, packages.count())), folder)
