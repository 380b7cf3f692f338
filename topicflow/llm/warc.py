"""Writing web archives (WARC 1.1, one gzip member per record) and reading them back."""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.tables import named, small
from topicflow.session import checkpointed

#: Compressed size at which a task begins another archive.
_ARCHIVE_BYTES = 256 << 20
_READ_BYTES = 1 << 20


def _at(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that all executors share, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def warc_record(record_id: str, url: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One compressed record: a response with its payload, or a revisit that refers to an equal one.

    Both carry the HTTP headers, with the payload's length, and its digest.
    """
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",  # the tables don't tell when a page was fetched
        "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
    ]
    if refers_to is None:
        block += payload
    else:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += [f"WARC-Block-Digest: sha1:{_digest(block)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _members(stream) -> Iterator[bytes]:
    """The uncompressed records of an archive, one gzip member at a time."""
    held, unpack, parts = b"", zlib.decompressobj(31), []
    while held := held or stream.read(_READ_BYTES):
        parts.append(unpack.decompress(held))
        held = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
    if parts:  # bytes that followed the last whole record
        raise ValueError("the archive ends inside a record")


def _headers(data: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])}


def read_records(stream) -> Iterator[dict]:
    """The records of an open archive, in order: type, id, url, refers_to, payload, its length and digest.

    Content-Length frames each block.  A block or payload that its digest does
    not match stops the reading with an error.
    """
    for record in _members(stream):
        head, _, rest = record.partition(b"\r\n\r\n")
        headers = _headers(head)
        size = int(headers["content-length"])
        block = rest[:size]
        if len(block) < size or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"bad length of record {headers.get('warc-record-id')}")
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        response = headers["warc-type"] == "response"
        if headers["warc-block-digest"] != f"sha1:{_digest(block)}" or response and digest != _digest(payload):
            raise ValueError(f"bad digest of record {headers.get('warc-record-id')}")
        plain = lambda name: headers[name][len("<urn:page:") : -1] if name in headers else None
        yield {
            "record_type": headers["warc-type"], "record_id": plain("warc-record-id"), "url": headers["warc-target-uri"],
            "refers_to": plain("warc-refers-to"), "payload": payload if response else None,
            "payload_bytes": int(_headers(http)["content-length"]), "payload_digest": digest,
        }


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_revisit: int = 0
) -> DataFrame:
    """Write a record for every page into new archives under ``folder``; their paths and record counts.

    Of pages with equal payloads of ``least_revisit`` bytes or more, the one
    with the smallest id is stored whole and the others refer to it.

    ``folder`` must be one that all executors reach.  An archive counts once
    its task has ended, so what a lost executor left half-written is never
    listed.  Null payloads and addresses count as empty.  Rows that repeat an
    id and a payload are all stored whole.  Null ids come back as null.  An
    empty table writes no archive.
    """
    payload = F.coalesce(named(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(named(id_col).cast("string").alias("id"), named(id_col).alias("order"), F.coalesce(named(url_col), F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = checkpointed(
        rows.where(F.length("payload") >= least_revisit).groupBy("digest").agg(F.min("order").cast("string").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _at(folder)
        store.create_dir(root, recursive=True)
        out = None
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(4))):
                if out is None:
                    name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record_id, url, data, first = (x.as_py() for x in row)
                out.write(warc_record(record_id or "", url, data, first if first != record_id else None))
                records += 1
                if out.tell() > _ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return checkpointed(
        rows.join(small(repeated), "digest", "left").select("id", "url", "payload", "first").mapInArrow(write, "path string, records bigint")
    )


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all archives, with the columns of ``read_records``; one task reads one or more archives.

    ``archives`` has their ``path`` and the number of ``records`` that each must hold.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, records in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, place = _at(path)
                with store.open_input_stream(place, compression=None) as stream:
                    held, size, count = [], 0, 0
                    for record in read_records(stream):
                        count += 1
                        size += len(record["payload"] or b"")
                        held.append(record if payloads else record | {"payload": None})
                        if size > 8 * _READ_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    if count != records:
                        raise ValueError(f"{path} holds {count} records, not {records}")
                    yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema(
        [(x, pa.string()) for x in ("record_type", "record_id", "url", "refers_to")]
        + [("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    )
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path", "records").repartition(tasks, "path").mapInArrow(
        read, "record_type string, record_id string, url string, refers_to string, payload binary, payload_bytes bigint, payload_digest string"
    )
