"""Write pages to WARC archives with an index, and read records back by byte range.

Each task writes one archive of separately compressed records and returns their
index rows: file, offset, length, URL and digest. Readers sort the rows they
want by file and offset and join neighbouring ranges into one read. Of pages
with equal payloads one is stored whole, the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.batches import small_batches

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
#: Ranges this close are read at once, up to the given size.
MAX_GAP, MAX_READ = 64_000, 8_000_000
#: Archive bytes that one task reads.
TASK_BYTES = 4_000_000


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder: a local or shared path, or a URI such as hdfs:// or s3://."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def _record(page_id: int | None, url: str | None, digest: str, size: int, payload: bytes | None, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    address = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:x-page:{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write one record per page under a new folder and return its index.

    ``folder`` must be one that all machines share. Of equal payloads the page
    with the largest id is the response and the others revisit it. A null page
    is an empty payload, a null URL ``about:blank``. A page without id is a
    response, and so are repeated rows of the page with the largest id. Other
    columns are ignored. Every run of the plan writes archives anew, so store
    the index before using it.
    """
    html = F.encode(F.coalesce(html_column, F.lit("")), "utf-8")
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), html.alias("payload"))
    rows = rows.withColumn("key", F.sha1("payload"))
    shared = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("page_id").alias("last")).where("n > 1").drop("n")
    refers_to = F.when(F.col("page_id") < F.col("last"), F.col("last"))
    rows = rows.join(shared, "key", "left").withColumn("refers_to", refers_to)
    rows = rows.select("page_id", "url", "key", F.octet_length("payload").cast("long").alias("size"), F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "refers_to")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root)
        name, offset, out = f"pages-{uuid4().hex}.warc.gz", 0, None
        for batch in small_batches(batches):
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            index = []
            for row in batch.to_pylist():
                digest = base64.b32encode(bytes.fromhex(row["key"])).decode()
                record = _record(row["page_id"], row["url"], digest, row["size"], row["payload"], row["refers_to"], date)
                out.write(record)
                kind = "response" if row["refers_to"] is None else "revisit"
                index.append((row["page_id"], row["url"], digest, kind, name, offset, len(record)))
                offset += len(record)
            yield _batch(index, ["page_id", "url", "digest", "record_type", "file", "offset", "length"], [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()])
        if out:
            out.close()

    return rows.mapInArrow(written, INDEX)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _ranges(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Runs of index rows that one read covers."""
    run: list[dict] = []
    for row in rows:
        if run and (row["file"] != run[-1]["file"] or row["offset"] - run[-1]["offset"] - run[-1]["length"] > MAX_GAP or row["offset"] + row["length"] - run[0]["offset"] > MAX_READ):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def parse_record(data: bytes) -> dict:
    """Fields of one compressed record, its digest taken from the payload where it has one."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    number = re.search(r"-?\d+|$", fields.get("WARC-Refers-To", ""))[0]
    return {
        "record_type": fields["WARC-Type"],
        "refers_to": int(number) if number else None,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload": None if revisit else payload,
    }


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the given index rows, read from the archives of a folder."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for run in _ranges(row for batch in small_batches(batches) for row in batch.to_pylist()):
            with store.open_input_file(f"{root}/{run[0]['file']}") as file:
                start = run[0]["offset"]
                data = file.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
            rows = []
            for entry in run:
                record = parse_record(data[entry["offset"] - start :][: entry["length"]])
                rows.append((entry["page_id"], entry["url"], *(record[k] for k in ("record_type", "refers_to", "payload_bytes", "payload_digest")), record["payload"] if with_payload else None))
            yield _batch(rows, [x.split()[0] for x in RECORDS.split(", ")], [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()])

    # by the bytes to read; the index alone is so small that Spark would deal it to a few tasks
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 1) // TASK_BYTES)
    ordered = index.select("page_id", "url", "file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, RECORDS)
