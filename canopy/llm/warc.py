"""Web archives (WARC files) as a Spark data source.

Writing gives one file per task; a list of the files of finished tasks is stored
last, so leftovers of lost tasks are never read. Reading plans a partition per
file, parses a record's headers first, and steps over the payload of a record
that the pushed-down filters exclude.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from canopy.llm.common import have, read
from canopy.session import scratch_path

# Column, header and type of what a record says about its payload.
FIELDS = [
    ("record_id", "WARC-Record-ID", str), ("record_type", "WARC-Type", str), ("target_uri", "WARC-Target-URI", str),
    ("refers_to", "WARC-Refers-To", str), ("payload_digest", "WARC-Payload-Digest", str), ("payload_bytes", "X-Payload-Length", int),
]
SCHEMA = ", ".join(f"{name} {'long' if kind is int else 'string'}" for name, _, kind in FIELDS) + ", payload binary"
LIST = "_files.json"
# Payloads shorter than this are stored again rather than referred to.
LEAST_SHARED = 100


@dataclass
class Written(WriterCommitMessage):
    """The file that a task has finished."""

    file: str


@dataclass
class ArchiveFile(InputPartition):
    """One file of an archive."""

    path: str


def write_record(out, row) -> None:
    """Append one record. A payload comes as the body of an HTTP response; without one the block is empty."""
    head = [f"{header}: {str(row[name]).translate({10: '%0A', 13: '%0D'})}" for name, header, _ in FIELDS if row[name] is not None]
    block = b""
    if row["payload"] is not None:
        head.append("Content-Type: application/http; msgtype=response")
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(row["payload"]) + bytes(row["payload"])
    head = ["WARC/1.1", *head, f"Content-Length: {len(block)}"]
    out.write("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def read_records(source, wanted) -> Iterator[tuple]:
    """Rows of the records whose headers ``wanted`` accepts; the payloads of others are stepped over."""
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts at byte {source.tell() - len(line)}")
        headers = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        row = {name: headers.get(header.lower()) for name, header, _ in FIELDS}
        row = {name: row[name] if row[name] is None else kind(row[name]) for name, _, kind in FIELDS}
        if not wanted(row):
            source.seek(size + 4, 1)
            continue
        block = source.read(size)
        source.read(4)
        payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block if size else None
        yield (*row.values(), payload)


class ArchiveWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/{name}", compression=None, buffer_size=1 << 20) as out:
            for row in iterator:
                record = io.BytesIO()
                write_record(record, row)
                out.write(gzip.compress(record.getvalue(), 3))  # each record on its own, as is usual
        return Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        with store.open_output_stream(f"{folder}/{LIST}") as out:
            out.write(json.dumps([m.file for m in messages if m]).encode())


class ArchiveReader(DataSourceReader):
    def __init__(self, path: str):
        self.path, self.tests = path, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take filters for a header's value; Spark applies the others."""
        names = {name for name, _, _ in FIELDS}
        for f in filters:
            if isinstance(f, EqualTo | In) and len(f.attribute) == 1 and f.attribute[0] in names:
                self.tests.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        store, folder = fs.FileSystem.from_uri(self.path)
        with store.open_input_stream(f"{folder}/{LIST}") as listed:
            return [ArchiveFile(f"{folder}/{name}") for name in json.loads(listed.read())] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if partition.path:
            store, _ = fs.FileSystem.from_uri(self.path)
            with gzip.GzipFile(fileobj=io.BufferedReader(store.open_input_file(partition.path), 1 << 20)) as source:
                yield from read_records(source, lambda row: all(row[name] in values for name, values in self.tests))


class ArchiveSource(DataSource):
    """``spark.read.format("warc").load(path)`` and ``df.write.format("warc").mode("append").save(path)`` into a new folder."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return ArchiveReader(self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return ArchiveWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session and let filters reach it."""
    spark.dataSource.register(ArchiveSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_records(pages: DataFrame) -> DataFrame:
    """Records for ``(page_id, url, html)``: a response per page, or a revisit of an earlier equal payload.

    Of pages with equal payloads of ``LEAST_SHARED`` bytes or more, the one with
    the smallest page_id is the response. A null html is an empty payload. A page
    without an ID revisits like any other, and is a response if none of its copies
    has one. Equal rows get equal records. Other columns are ignored.
    """
    have(pages, "page_id", "url", "html")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    shared = rows.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(shared.where("n > 1 and first is not null").drop("n"), "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    return rows.select(
        name("page_id").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(again, name("first")).alias("refers_to"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload"),
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read these back, and report each record.

    Size and digest of a response are taken from the payload that was read.
    """
    register(spark)
    path = scratch_path(spark, "archive")
    archive_records(read(spark, folder, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    page = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long")
    return records.select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )
