"""Web pages as WARC records inside ZIP packages, and a reader for such packages.

Each package holds two stored (not deflated) members: `archive/data.warc.gz`, one
gzip member for each record, and `indexes/index.cdxj`, one line for each record
with its place. The reader finds the members through the central directory,
ZIP64 fields included, and then reads single records by their place in the
package; nothing is unpacked to disk.

Of records with equal payloads of at least `least` bytes, the one with the largest
page_id is written in full. The others are `revisit` records, which name it and
carry the length and digest of the payload, but not the payload.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpulse.llm.files import created, opened
from wordpulse.llm.hashing import texts
from wordpulse.llm.tables import partitions, read, saved
from wordpulse.session import run_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
WRITTEN_AT = "2024-05-06T00:00:00Z"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the HTTP header alone. Without a page_id it has a random name."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {WRITTEN_AT}"]
    if url:
        lines.append("WARC-Target-URI: " + "".join(url.splitlines()))
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of a record."""

    def header(lines: bytes) -> dict[str, str]:
        pairs = (x.partition(": ") for x in lines.decode().split("\r\n")[1:])
        return {k.lower(): v for k, _, v in pairs}

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = header(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, header(http), payload


def page_number(name: str | None) -> int | None:
    """The page_id in a record's name, if it has one."""
    return int(name[:-1].rpartition(":")[2]) if name and name.startswith("<urn:page:") else None


class Package:
    """A ZIP file whose members are stored as they are, open for reading at any place."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        self.members = {name: self._start(at, size) for name, at, size in self._directory()}

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _directory(self) -> Iterator[tuple[str, int, int]]:
        """Name, place of the local header and size of each member."""
        whole = self.file.size()
        tail_at = max(0, whole - 65_557)
        tail = self._read(tail_at, whole - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP file")
        size, start = struct.unpack("<II", tail[end + 12 : end + 20])
        locator = end - 20
        if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
            large = self._read(struct.unpack("<Q", tail[locator + 8 : locator + 16])[0], 56)
            size, start = struct.unpack("<QQ", large[40:56])
        directory, at = self._read(start, size), 0
        while at < len(directory):
            method, packed, full = struct.unpack("<10xH8xII", directory[at : at + 28])
            name, extra, comment = struct.unpack("<HHH", directory[at + 28 : at + 34])
            local = struct.unpack("<I", directory[at + 42 : at + 46])[0]
            title = directory[at + 46 : at + 46 + name].decode()
            if method:
                raise ValueError(f"{title} is not stored as it is")
            more = directory[at + 46 + name : at + 46 + name + extra]
            while len(more) >= 4:
                kind, length = struct.unpack("<HH", more[:4])
                if kind == 1:  # ZIP64: only fields that did not fit above, in this order
                    wide = iter(struct.unpack(f"<{length // 8}Q", more[4 : 4 + length // 8 * 8]))
                    full, packed, local = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, local))
                more = more[4 + length :]
            yield title, local, packed
            at += 46 + name + extra + comment

    def _start(self, local: int, size: int) -> tuple[int, int]:
        name, extra = struct.unpack("<HH", self._read(local + 26, 4))
        return local + 30 + name + extra, size

    def part(self, member: str, at: int = 0, size: int | None = None) -> bytes:
        """`size` bytes of a member from place `at`, or all of it."""
        start, whole = self.members[member]
        return self._read(start + at, whole - at if size is None else size)

    def records(self) -> Iterator[bytes]:
        """Each record, found through the index and read alone."""
        for line in self.part(INDEX).splitlines():
            place = json.loads(line.split(b" ", 2)[2])
            yield gzip.decompress(self.part(RECORDS, int(place["offset"]), int(place["length"])))


def write_packages(pages: DataFrame, folder: str, least: int = 1000) -> DataFrame:
    """Write each row of `pages` (page_id, url, html) as a record; returns the packages' addresses.

    A null html is an empty payload. A page with a null page_id is written in full.
    Repeated rows are all written; rows that share a page_id are told apart by their html.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    known = saved(pages.select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"), F.octet_length("html").alias("size")), "page-digests")
    full = known.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = known.where(F.col("size") >= least).join(full, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: list[bytes] = []
        address = None
        for batch in batches:
            if address is None:
                address, file = created(folder, ".wacz")
                package = zipfile.ZipFile(file, "w", zipfile.ZIP_STORED)
                data = package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True)
                at = 0
            for page_id, url, html, refers_to in zip(batch.column("page_id").to_pylist(), batch.column("url").to_pylist(), texts(batch.column("html")), batch.column("refers_to").to_pylist(), strict=True):
                digest = hashlib.sha1(html).hexdigest()
                packed = gzip.compress(record(page_id, url, html, digest, refers_to), 3, mtime=0)
                data.write(packed)
                index.append(f"{'-' if page_id is None else page_id} {WRITTEN_AT} {json.dumps({'offset': str(at), 'length': str(len(packed)), 'digest': digest})}\n".encode())
                at += len(packed)
        if address is not None:
            data.close()
            package.writestr(zipfile.ZipInfo(INDEX), b"".join(index))
            package.close()
            file.close()
            yield pa.RecordBatch.from_pydict({"address": [address]})

    joined = pages.withColumn("digest", F.sha1(F.col("html").cast("binary"))).join(again, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    return saved(joined.mapInArrow(write, "address string"), "packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """One row for each record: page_id, url, record_type, payload_bytes, payload_digest, refers_to and payload.

    A revisit has no payload here; its length and digest are those of the page it refers to.
    """

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for address in batch.column("address").to_pylist():
                rows = []
                with opened(address) as file:
                    for data in Package(file).records():
                        warc, http, payload = parse_record(data)
                        first = warc["warc-type"] == "response"
                        rows.append((page_number(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"], len(payload) if first else int(http["content-length"]), hashlib.sha1(payload).hexdigest() if first else warc["warc-payload-digest"].partition(":")[2], page_number(warc.get("warc-refers-to")), payload if first else None))
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    spread = packages.repartition(partitions(packages.sparkSession), "address")
    return spread.mapInArrow(load, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")


def page_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as a record in an archive package, read back from there."""
    packages = write_packages(read(spark, tables, "pages"), run_dir(spark, "wacz"))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
