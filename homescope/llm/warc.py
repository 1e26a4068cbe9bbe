"""WARC archives written and read in parallel.

Archives are gzip files with one member a record. Any number of tasks can read one file: each
scans its range of bytes for the start of a gzip member, accepts it if it decodes to a WARC
header, and owns the records that start inside its range, reading past the end to finish the
last one.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.phases import few_at_once
from homescope.session import cut_lineage, new_work_path

MAGIC = b"\x1f\x8b\x08"
HEADER_END = b"\r\n\r\n"
RANGE_BYTES = 16 << 20
READ_BYTES = 1 << 20
SMALLEST_REVISIT = 1_000


def _record(kind: str, record: str, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One compressed record. A revisit names the record it repeats and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    url = "".join(c for c in url if c.isprintable())
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{record}>", f"WARC-Date: {date}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress("\r\n".join(lines).encode() + HEADER_END + block + HEADER_END) + member.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one record for every row of ``pages`` to archives under ``folder``, a new folder that
    all executors reach; returns ``path`` and ``bytes`` of each archive.

    Of rows with equal payloads of at least 1,000 bytes, the one with the largest id is written
    in full; the others are revisits that refer to it. A null payload is empty, a null URL too.
    A task that is run again writes a new file; only files of finished tasks are returned.
    """
    few_at_once(pages.sparkSession)
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    originals = (
        rows.where(F.octet_length("payload") >= SMALLEST_REVISIT)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "original")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        store.create_dir(base)
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {c: batch[c][i].as_py() for c in batch.schema.names}
                    again = row["original"] is not None and row["original"] != row["id"]
                    data = _record("revisit" if again else "response", row["id"], row["url"], row["payload"], row["digest"], row["original"] if again else None, date)
                    out.write(data)
                    size += len(data)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return cut_lineage(rows.join(originals, "digest", "left").mapInArrow(write, "path string, bytes long"))


def _members(file, start: int, stop: int) -> Iterator[bytes]:
    """The uncompressed records that start in the bytes ``start`` to ``stop`` of an archive."""
    file.seek(start)
    data, at = b"", start
    while True:
        found = data.find(MAGIC)
        while found < 0:
            at += max(0, len(data) - len(MAGIC) + 1)
            data = data[-len(MAGIC) + 1 :]
            more = file.read(READ_BYTES) if at < stop else b""
            if not more:
                return
            data += more
            found = data.find(MAGIC)
        at, data = at + found, data[found:]
        if at >= stop:
            return
        member, parts, rest, checked = zlib.decompressobj(31), [], data, False
        used = len(data)
        try:
            while not member.eof:
                parts.append(member.decompress(rest))
                if not checked and sum(map(len, parts)) >= 5:
                    if not b"".join(parts).startswith(b"WARC/"):
                        raise zlib.error("no record header")
                    checked = True
                if member.eof:
                    break
                rest = file.read(READ_BYTES)
                if not rest:
                    raise zlib.error("the archive ends inside a record")
                used += len(rest)
        except zlib.error:
            # Not a member: go on behind these magic bytes.
            file.seek(at + 1)
            at, data = at + 1, b""
            continue
        at, data = at + used - len(member.unused_data), member.unused_data
        yield b"".join(parts)


def _parsed(record: bytes) -> dict:
    head, _, block = record.partition(HEADER_END)
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:] if ": " in line)
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(HEADER_END)
    lengths = [line.split(b":", 1)[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    return {
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "url": fields.get("WARC-Target-URI"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if fields["WARC-Type"] == "revisit" else hashlib.sha1(payload).hexdigest(),
        "payload_bytes": int(lengths[0]) if lengths else len(payload),
        "payload": payload,
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of ``archives`` (``path``, ``bytes``): ``record_type``, ``record_id``,
    ``refers_to``, ``url``, ``payload_digest``, ``payload_bytes`` (of the full payload, also for a
    revisit) and ``payload`` (empty for a revisit). Bytes between records and a record cut off
    by the end of a file are passed over; an empty archive has no records."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, size in zip(*(batch[c].to_pylist() for c in ("path", "start", "bytes"))):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    held, weight = [], 0
                    for record in _members(file, start, min(size, start + RANGE_BYTES)):
                        held.append(_parsed(record))
                        weight += len(record)
                        if weight >= READ_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, weight = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)

    kinds = {"record_type": "string", "record_id": "string", "refers_to": "string", "url": "string", "payload_digest": "string", "payload_bytes": "long", "payload": "binary"}
    schema = pa.schema([(k, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[v]) for k, v in kinds.items()])
    ranges = archives.where("bytes > 0").withColumn("start", F.explode(F.expr(f"sequence(0L, bytes - 1, {RANGE_BYTES}L)")))
    # A number of its own keeps Spark from joining these light rows, whose reading is heavy, in one task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, ", ".join(f"{k} {v}" for k, v in kinds.items()))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives in the shared work folder and read their records back."""
    archives = write_archives(spark.read.parquet(f"{root}/pages.parquet"), new_work_path(spark, "archives"))
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).cast("long")
    return read_archives(archives).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to")
    )
