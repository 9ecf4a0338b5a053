"""Web archives: a deterministic sharded WARC writer, and its reader.

Records are cut into shards by id ranges and sorted there by Spark. A task streams its shard
record by record into a file and starts the next one once a file reaches its compressed size, so
a shard may be larger than memory. A file is written under a temporary name and renamed when it
is whole; the manifest, a Parquet table that Spark commits last, lists the files that count.
A task that runs again writes the same bytes under the same names.

Of records with equal payloads of at least ``REVISIT_BYTES``, the one with the largest id holds
the payload and the others refer to it.

Rows: a null payload is empty; a null URL leaves the header out; null ids sort first; rows that
repeat an id are written each; an empty table gives an empty manifest; columns other than those
named are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.staging import staged
from gristmill.llm.textarrays import blocks
from gristmill.session import work_path
from gristmill.sources.tables import table_path

#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000
#: A table of n times as many payload bytes has the square root of n shards, so both their number
#: and their size stay workable: 9 shards of 16 MB, or 7,000 of 14 GB for 100 TB.
SHARD_UNIT = 2 << 20
#: A file is closed once it holds this many compressed bytes.
FILE_BYTES = 256 << 20
LEVEL = 4
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None,
           date: str) -> bytes:
    """One uncompressed WARC record, its headers and digests made anew."""
    block = HTTP if refers_to is not None else HTTP + payload
    sha1 = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", _record_id(page)), ("WARC-Date", date),
            ("WARC-Target-URI", "".join(url.split()) if url else None),
            ("WARC-Payload-Digest", sha1(payload)), ("WARC-Block-Digest", sha1(block)),
            ("WARC-Refers-To", None if refers_to is None else _record_id(refers_to)),
            ("WARC-Profile", None if refers_to is None else PROFILE),
            ("Content-Type", "application/http; msgtype=response"),
            ("X-Page-ID", page), ("X-Refers-To-Page-ID", refers_to),
            ("X-Payload-Length", len(payload)), ("Content-Length", len(block))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _boundaries(pages: DataFrame, shard_unit: int) -> np.ndarray:
    """Ids that cut the table into ranges of about equal payload.

    The ids come from a hash-chosen sample of about eight for each shard, so that equal tables
    are cut alike. Only these ids reach the driver.
    """
    total = pages.agg(F.sum(F.octet_length("payload")).alias("bytes"), F.count("*").alias("n")).first()
    shards = math.ceil(math.sqrt((total["bytes"] or 0) / shard_unit))
    if shards < 2:
        return np.zeros(0, dtype=np.int64)
    every = max(1, total["n"] // (8 * shards))
    ids = (pages.where(F.col("id").isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(every)) == 0))
           .select("id").distinct().toPandas()["id"].sort_values().to_numpy())
    return ids[:: max(1, len(ids) // shards)][1:]


class ArchiveFile:
    """A WARC file in the making, under a temporary name until it is closed."""

    def __init__(self, folder: str, shard: int, number: int):
        self.target, self.base = fs.FileSystem.from_uri(folder)
        self.target.create_dir(self.base, recursive=True)
        self.shard, self.number = shard, number
        self.name = f"shard-{shard:08d}-{number:05d}.warc.gz"
        self.unfinished = f"{self.base}/.{self.name}.{uuid.uuid4().hex}"
        self.out = self.target.open_output_stream(self.unfinished, compression=None)
        self.records, self.size, self.digest = 0, 0, hashlib.sha1()

    def add(self, content: bytes) -> None:
        press = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
        member = press.compress(content) + press.flush()
        self.out.write(member)
        self.digest.update(member)
        self.records += 1
        self.size += len(member)

    def close(self) -> pa.RecordBatch:
        """Give the file its name, and return its row of the manifest."""
        self.out.close()
        self.target.move(self.unfinished, f"{self.base}/{self.name}")
        return pa.record_batch([[self.name], [self.records], [self.size], [self.digest.hexdigest()]],
                               names=["file", "records", "bytes", "sha1"])


def write(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
          payload_col: str = "html", date: str = "2024-01-01T00:00:00Z",
          shard_unit: int = SHARD_UNIT, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the table as WARC files in ``folder`` and return the manifest: (file, records,
    bytes, sha1). Ids are integers. The folder is one that all executors share."""
    source = pages.select(F.col(id_col).cast("long").alias("id"),
                          F.col(url_col).cast("string").alias("url"),
                          F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"))
    cuts = _boundaries(source, shard_unit)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(cuts, ids.fillna(0), "right")))

    digests = staged(source.select("id", F.sha1(F.col("payload").cast("binary")).alias("digest"))
                     .where(F.octet_length("payload") >= REVISIT_BYTES), "payload-digests")
    stored = (digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    revisits = (digests.join(stored, "digest")
                .where("refers_to is not null and (id is null or id < refers_to)").distinct())
    # A revisit travels as a row without payload, sorted ahead of the records of its id.
    rows = source.unionByName(revisits, allowMissingColumns=True).withColumn("shard", shard_of("id"))
    ordered = (rows.repartitionById(len(cuts) + 1, "shard")
               .sortWithinPartitions("shard", "id", F.col("payload").isNotNull(), "url", "payload"))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, current, refers = None, None, {}
        for block in blocks(batches, "payload"):
            for shard, page, url, payload, digest, refers_to in zip(*(
                    block.column(c).to_pylist()
                    for c in ("shard", "id", "url", "payload", "digest", "refers_to"))):
                if page != current:
                    current, refers = page, {}
                if payload is None:
                    refers[digest] = refers_to
                    continue
                if file and (file.shard != shard or file.size >= file_bytes):
                    yield file.close()
                    file = ArchiveFile(folder, shard, file.number + 1 if file.shard == shard else 0)
                file = file or ArchiveFile(folder, shard, 0)
                content = payload.encode()
                other = refers.get(hashlib.sha1(content).hexdigest()) if refers else None
                file.add(record(page, url, content, other, date))
        if file:
            yield file.close()

    manifest = ordered.mapInArrow(write_files, "file string, records long, bytes long, sha1 string")
    manifest.write.parquet(f"{folder}/manifest")
    return manifest.sparkSession.read.parquet(f"{folder}/manifest")


def members(stream) -> Iterator[bytes]:
    """The gzip members of a stream, each one record, with one record in memory at a time."""
    waiting = b""
    while True:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            chunk = waiting or stream.read(1 << 20)
            waiting = b""
            if not chunk:
                if parts:
                    raise ValueError("a WARC file ends within a record")
                return
            parts.append(unpack.decompress(chunk))
        waiting = unpack.unused_data
        yield b"".join(parts)


def parse(content: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of a record, and its payload after the HTTP header."""
    head, _, rest = content.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def read(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the manifest's files: (page_id, url, record_type, refers_to,
    payload_bytes, payload_digest, payload). The payload of a revisit is null. A payload that
    does not match its digest fails the job."""
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x for batch in batches for x in batch.column("file").to_pylist()):
            source, base = fs.FileSystem.from_uri(folder)
            rows, size = [], 0
            with source.open_input_stream(f"{base}/{name}", compression=None) as stream:
                for content in members(stream):
                    headers, payload = parse(content)
                    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
                    whole = headers["WARC-Type"] == "response"
                    if whole and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"{name}: a payload does not match its digest")
                    number = lambda key: int(headers[key]) if key in headers else None
                    rows.append((number("X-Page-ID"), headers.get("WARC-Target-URI"),
                                 headers["WARC-Type"], number("X-Refers-To-Page-ID"),
                                 number("X-Payload-Length"), digest.hex(),
                                 payload.decode() if whole and with_payload else None))
                    size += len(payload) if with_payload else 0
                    if len(rows) >= 5000 or size >= 8 << 20:
                        yield _batch(rows)
                        rows, size = [], 0
            if rows:
                yield _batch(rows)

    # An explicit number of tasks: names are short, but the files behind them are not.
    tasks = max(1, min(manifest.count(), 10_000))
    return manifest.select("file").repartition(tasks, "file").mapInArrow(run, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                           names=["page_id", "url", "record_type", "refers_to", "payload_bytes",
                                  "payload_digest", "payload"])


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as an archive in the shared folder, and list its records as read back."""
    folder = work_path(spark, "pages-warc")
    manifest = write(spark.read.parquet(table_path(root, "pages")), folder)
    return read(manifest, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
