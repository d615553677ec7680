"""A Spark data source for web archives (WARC 1.1).

Reading plans one partition per group of files, checks the record type and
other header predicates right after a record's header, and skips the payload
of records that no one asked for by seeking past it.  Writing puts each task's
records into a file of its own that appears only when the whole job commits.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
    StringStartsWith, WriterCommitMessage,
)

#: Columns, and the header that holds each.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes bigint, payload binary")
#: How a revisit record says that its payload equals the one it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
PARTITION_BYTES = 128 << 20


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an archive folder; ``s3a`` is another name of ``s3``."""
    scheme, colon, rest = path.partition("://")
    try:
        return fs.FileSystem.from_uri(f"s3://{rest}" if colon and scheme in ("s3a", "s3n") else path)
    except pa.ArrowInvalid as error:
        raise ValueError(f"no archives at {path}: give an absolute path or a file, hdfs, s3, s3a, gs "
                         "or abfss address") from error


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    """The archive that one task wrote, if it had records."""

    name: str | None


def plan_files(files: list[tuple[str, int]], limit: int = PARTITION_BYTES) -> list[Files]:
    """Group files into partitions of about ``limit`` bytes; a larger file stands alone."""
    parts, size = [], limit
    for path, length in sorted(files):
        if size + length > limit:
            parts.append(Files([]))
            size = 0
        parts[-1].paths.append(path)
        size += length
    return parts


def _headers(stream) -> dict[str, str]:
    """Named fields up to the blank line; empty at the end of the stream."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8").partition(":")
        found[name.lower()] = value.strip().strip("<>")
    return found


def read_records(stream, wanted=lambda record: True, payloads: bool = True) -> Iterator[dict]:
    """Records of an open archive that ``wanted`` accepts by their headers.

    ``payload_bytes`` is the length of the full payload, which revisit
    records state without repeating it.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        headers = _headers(stream)
        end = stream.tell() + int(headers["content-length"])
        record = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
        if record["payload_digest"]:
            record["payload_digest"] = record["payload_digest"].removeprefix("sha1:")
        if wanted(record):
            http = _headers(stream) if headers.get("content-type", "").startswith("application/http") else {}
            left = end - stream.tell()
            record["payload_bytes"] = int(http.get("content-length", left))
            read = payloads and record["record_type"] != "revisit"
            record["payload"] = stream.read(left) if read else None
            yield record
        stream.seek(end)


def record_bytes(row: dict, date: str) -> bytes:
    """One record with the HTTP header of its payload; revisits leave the payload out."""
    payload = row["payload"] or b""
    length = row["payload_bytes"] if row["payload"] is None else len(payload)
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {length or 0}\r\n\r\n").encode()
    fields = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<{row['record_id']}>"),
              ("WARC-Date", date),
              ("WARC-Target-URI", row["target_uri"] and quote(row["target_uri"], safe="!#$%&'()*+,/:;=?@[]~")),
              ("WARC-Profile", row["record_type"] == "revisit" and SAME_PAYLOAD),
              ("WARC-Refers-To", row["refers_to"] and f"<{row['refers_to']}>"),
              ("WARC-Payload-Digest", row["payload_digest"] and f"sha1:{row['payload_digest']}"),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(http) + len(payload)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http + payload + b"\r\n\r\n"


class WarcReader(DataSourceReader):
    """Reads the columns of ``schema`` from all archives in a folder."""

    def __init__(self, path: str, schema):
        self.path, self.columns = path, schema.names
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for item in filters:
            if isinstance(item, (EqualTo, In, StringStartsWith)) and item.attribute[0] in HEADERS:
                self.filters.append(item)
            else:
                yield item

    def wanted(self, record: dict) -> bool:
        for item in self.filters:
            value = record[item.attribute[0]]
            if value is None or not (
                    value.startswith(item.value) if isinstance(item, StringStartsWith)
                    else value in (item.value if isinstance(item, In) else (item.value,))):
                return False
        return True

    def partitions(self) -> list[Files]:
        store, root = _opened(self.path)
        found = store.get_file_info(fs.FileSelector(root))
        return plan_files([(f.path, f.size) for f in found
                           if f.is_file and f.path.endswith((".warc", ".warc.gz"))])

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        kinds = {name: pa.string() for name in HEADERS} | {
            "payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(name, kinds[name]) for name in self.columns])
        store, _ = _opened(self.path)
        rows, size = [], 0
        for path in partition.paths if partition else ():
            with store.open_input_file(path) as file:
                stream = (gzip.GzipFile(fileobj=file) if path.endswith(".gz")
                          else io.BufferedReader(file, 1 << 20))
                for record in read_records(stream, self.wanted, "payload" in self.columns):
                    rows.append(record)
                    size += 500 + len(record["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive per task, first under a hidden name."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = _opened(self.path)
        name, date = f"{uuid.uuid4().hex}.warc", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        store.create_dir(root, recursive=True)
        written = False
        with store.open_output_stream(f"{root}/_{name}.part") as file:
            for batch in iterator:
                for start in range(0, batch.num_rows, 256):
                    rows = batch.slice(start, 256).to_pylist()
                    file.write(b"".join(record_bytes(row, date) for row in rows))
                    written = True
        return Written(name if written else None)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _opened(self.path)
        for message in messages:
            if message and message.name:
                store.move(f"{root}/_{message.name}.part", f"{root}/{message.name}")

    def abort(self, messages: list[Written | None]) -> None:
        """Unfinished archives keep their hidden names, which no reader opens."""


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, shared: DataFrame) -> DataFrame:
    """A record per page; a payload in ``shared`` is stored once and revisited elsewhere."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "payload_digest", F.sha1("payload"))
    revisit = F.col("original").isNotNull() & (F.col("original") != F.col("page_id"))
    uri = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    return rows.join(shared, "payload_digest", "left").select(
        uri("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(revisit, uri("original")).alias("refers_to"),
        "payload_digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def shared_payloads(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Digest and largest ``page_id`` of payloads of at least ``min_bytes`` that several pages have."""
    return (pages.where(F.octet_length("html") >= min_bytes)
            .groupBy(F.sha1(F.col("html").cast("binary")).alias("payload_digest"))
            .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
            .where(F.col("n") > 1).drop("n"))
