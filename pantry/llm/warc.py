"""WARC archives of web pages: a deduplicating writer and a splittable reader.

Every record is a gzip member of its own.  That lets the reader cut an archive at any byte:
each task scans its range for the gzip magic, proves a candidate by decoding a WARC header
from it, and owns the records that start inside its range, wherever they end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.words import utf8

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 8 << 20
READ_BYTES = 1 << 18
COMPRESSION = 4
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Tasks that share the splits of very many archives.
MOST_PARTS = 50_000
RECORDS = ("page_id string, url string, record_type string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder named as Spark names it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def encode_record(page_id: str, url: str, payload: bytes, refers_to: str | None,
                  date: str) -> bytes:
    """One gzipped record: the whole response, or a revisit that keeps only its head."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = head if refers_to is not None else head + payload
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
              f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}",
              f"WARC-Payload-Digest: sha1:{digest}",
              "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
                           ) + packer.flush()


def decode_record(record: bytes) -> tuple:
    """The columns of ``RECORDS`` from one unzipped record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    refers = fields.get("WARC-Refers-To")
    return (fields["WARC-Record-ID"][10:-1], fields["WARC-Target-URI"], fields["WARC-Type"],
            refers and refers[10:-1], fields["WARC-Payload-Digest"].removeprefix("sha1:"), size,
            None if refers else payload)


def records_in_range(file, size: int, start: int, end: int) -> Iterator[bytes]:
    """Unzipped records whose first byte lies in [start, end) of an open file."""
    data = file.read_at(min(end + len(MAGIC) - 1, size) - start, start)
    at = data.find(MAGIC)
    while 0 <= at < end - start:
        unpacker = zlib.decompressobj(31)
        parts, used = [], at
        try:
            while not unpacker.eof:
                if used < len(data):
                    piece = data[used:used + READ_BYTES]
                else:
                    piece = file.read_at(min(READ_BYTES, size - start - used), start + used)
                if not piece:
                    break
                parts.append(unpacker.decompress(piece))
                used += len(piece)
                if len(parts) == 1 and parts[0] and not parts[0].startswith(b"WARC/1."[:len(parts[0])]):
                    break
        except zlib.error:
            parts = []
        if unpacker.eof and parts:
            yield b"".join(parts)
            at = used - len(unpacker.unused_data)
        else:
            at += 1
        at = data.find(MAGIC, at)


def _write(path: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_folder(path)
        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                page_ids, urls, refers = (batch.column(i).to_pylist() for i in (0, 1, 3))
                for page, url, payload, first in zip(page_ids, urls, utf8(batch.column(2)), refers):
                    size += out.write(encode_record(page or "", url or "", payload, first, date))
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size])], ["name", "size"])
    return run


def write_warc(pages: DataFrame, path: str, min_payload: int = 0,
               date: str = "2025-01-01T00:00:00Z") -> None:
    """Archive pages (``page_id``, ``url``, ``html``) under ``path``, one record per row.

    Among pages with equal payloads of at least ``min_payload`` bytes, the one with the
    largest id is stored whole and the others become revisits of it.  A NULL html is an empty
    payload; a row without an id is always stored whole.  ``<path>/files`` lists the archives
    of completed tasks, so the leavings of a lost or repeated task are never read.
    """
    open_folder(path)[0].create_dir(open_folder(path)[1], recursive=True)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")
                        ).withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    keys = rows.where(F.octet_length("html") >= min_payload).select("page_id", "digest")
    firsts = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"),
                                        F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keys.join(firsts, "digest").where("page_id < refers_to").distinct()
    marked = rows.join(revisits, ["page_id", "digest"], "left")
    marked.select(F.col("page_id").cast("string"), "url", "html",
                  F.col("refers_to").cast("string")).mapInArrow(
        _write(path, date), "name string, size long").write.parquet(f"{path}/files")


def read_warc(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record under ``path``; ``payload`` is NULL for revisits, its size and digest are not."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_folder(path)
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                            for n, t in (c.split() for c in RECORDS.split(", "))])
        for batch in batches:
            for split in batch.to_pylist():
                held, weight = [], 0
                with store.open_input_file(f"{folder}/{split['name']}") as file:
                    for record in records_in_range(file, split["size"], split["start"],
                                                   min(split["start"] + split_bytes, split["size"])):
                        held.append(decode_record(record))
                        weight += len(record)
                        if weight > SPLIT_BYTES:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                            held, weight = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    files = spark.read.schema("name string, size long").parquet(f"{path}/files").where("size > 0")
    splits = files.select("*", F.explode(F.sequence(
        F.lit(0), F.col("size") - 1, F.lit(split_bytes))).alias("start"))
    # a fixed number of parts: by their few bytes, adaptive execution would merge all splits into one
    parts = min(max(splits.count(), 1), MOST_PARTS)
    return splits.repartition(parts, F.xxhash64("name", "start")).mapInArrow(run, RECORDS)
