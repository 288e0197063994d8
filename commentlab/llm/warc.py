"""Web pages as WARC archives: a sharded writer and the reader that goes with it.

Pages are sorted by page_id over the whole table, so equal input gives equal
archives. Each task writes its range to temporary files and starts a new one
when the compressed size reaches a limit; the names that a task reports count
only once Spark has committed the task. The files then move to their final
names, and the manifest that lists them is written last: what it does not
list is not part of the archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Compressed bytes after which a file is full.
FILE_BYTES = 64 << 20
DATE = "2000-01-01T00:00:00Z"
FILES = "name string, staged string, records long, bytes long"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or a URI."""
    return fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", folder))


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, newest) of the pages whose payload a page with a larger page_id repeats."""
    html = F.coalesce("html", F.lit(""))
    slim = pages.select(F.col("page_id").cast("long"), F.sha1(html).alias("digest"), F.octet_length(html).alias("n"))
    slim = slim.filter(F.col("n") >= least_bytes).select("page_id", "digest")
    newest = slim.groupBy("digest").agg(F.max("page_id").alias("newest"), F.min("page_id").alias("oldest"))
    return slim.join(newest.filter("oldest < newest"), "digest").filter("page_id < newest").select(
        "page_id", "digest", "newest").distinct()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with a response, or with a revisit of another page's response."""
    named = lambda k: f"<urn:page:{'none' if k is None else k}>"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {named(page_id)}", f"WARC-Date: {DATE}",
            "WARC-Target-URI: " + re.sub(r"[\s\x00-\x1f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or ""),
            "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            f"Payload-Length: {len(payload)}", "Content-Type: application/http;msgtype=response"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: {named(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["WARC-Block-Digest: sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
             f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every page as a record below a new folder; returns the manifest.

    Of pages with equal payloads of at least ``least_bytes`` the one with the
    largest page_id is a response and the others revisit it. NULL html is an
    empty payload, a NULL url an empty target. Rows without a page_id are
    responses; repeated rows are repeated records.
    """
    spark = pages.sparkSession
    revisits(pages, least_bytes).write.parquet(f"{folder}/revisits")
    known = spark.read.parquet(f"{folder}/revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _store(folder)
        task = TaskContext.get()
        part, staged, out, size, count = task.partitionId(), [], None, 0, 0
        store.create_dir(f"{top}/staged")

        def close() -> None:
            out.close()
            staged.append({"name": f"pages-{part:06d}-{len(staged):05d}.warc.gz", "staged": path, "records": count, "bytes": size})

        current, newest = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != current:
                    current, newest = row["page_id"], {}
                if row["newest"] is not None:
                    newest[row["digest"]] = row["newest"]
                    continue
                payload = (row["html"] or "").encode()
                digest = hashlib.sha1(payload).hexdigest()
                data = record(current, row["url"], payload, digest, newest.get(digest))
                if out and size + len(data) > file_bytes:
                    close()
                    out = None
                if not out:
                    path, size, count = f"staged/{part}-{task.taskAttemptId()}-{len(staged)}", 0, 0
                    out = store.open_output_stream(f"{top}/{path}", compression=None)
                out.write(data)
                size, count = size + len(data), count + 1
        if out:
            close()
        yield pa.RecordBatch.from_pylist(staged, schema=MANIFEST)

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                final = f"{top}/{row['name']}"
                if store.get_file_info(final).type == fs.FileType.NotFound:  # else an earlier try has moved it
                    store.move(f"{top}/{row['staged']}", final)
            yield batch

    # A page's revisit note sorts right before the page itself.
    notes = known.select("page_id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"),
                         F.lit(None).cast("string").alias("html"), "digest", "newest")
    rows = pages.select(F.col("page_id").cast("long"), F.lit(1), F.col("url").cast("string"), F.col("html").cast("string"),
                        F.lit(None).cast("string"), F.lit(None).cast("long"))
    notes.union(rows).repartitionByRange("page_id").sortWithinPartitions("page_id", "kind", "url").mapInArrow(
        write, FILES).write.parquet(f"{folder}/written")
    spark.read.parquet(f"{folder}/written").mapInArrow(publish, FILES).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


MANIFEST = pa.schema([("name", pa.string()), ("staged", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])


def members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The content of each gzip member of a file."""
    unpack, parts, data = zlib.decompressobj(31), [], stream.read(1 << 20)
    while data:
        parts.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
        data = data or stream.read(1 << 20)
    if parts:
        raise ValueError("the file ends within a record")


def parse(content: bytes) -> dict:
    """One record's fields; raises ValueError if its content does not match its digests."""
    head, block = content.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    number = lambda name: None if fields.get(name, "none").endswith("none>") or name not in fields else int(fields[name][10:-1])
    digest = lambda name: base64.b32decode(fields[name].removeprefix("sha1:")).hex()
    payload = block.split(b"\r\n\r\n", 1)[1] if fields["WARC-Type"] == "response" else None
    if hashlib.sha1(block).hexdigest() != digest("WARC-Block-Digest") or (
            payload is not None and hashlib.sha1(payload).hexdigest() != digest("WARC-Payload-Digest")):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload": payload,
            "payload_bytes": int(fields["Payload-Length"]), "payload_digest": digest("WARC-Payload-Digest"),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")}


RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives that the folder's manifest lists; a revisit's payload is NULL."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _store(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{top}/{name}", compression=None) as stream:
                    for content in members(stream):
                        rows.append(parse(content))
                        size += len(content)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    files = spark.read.parquet(f"{folder}/manifest").select("name")
    return files.repartition(max(1, files.count())).mapInArrow(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")
