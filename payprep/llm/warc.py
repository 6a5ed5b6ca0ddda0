"""Web archives: written as one gzip stream, normalised, and read by offset.

Many crawlers compress a whole archive as a single gzip stream, which can only
be read from the start. The normaliser inflates such a stream once, writes each
record again as a gzip member of its own, and keeps an index of where every
member lies. A record can then be read alone, and work on an archive split.

Archives are files in the cluster's shared storage. Every attempt of a task
writes files of its own names; only those named by the attempt that Spark
commits are read afterwards, so a lost executor leaves nothing half-written.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payprep.llm.stages import staged
from payprep.llm.words import slices
from payprep.session import new_run_dir

LEAST_SHARED = 1000  # bytes from which an equal payload is stored once
ARCHIVE_BYTES = 64 << 20  # payload after which a task begins a new archive
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 31  # window bits of zlib for a gzip header and trailer


def record(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit has the payload's headers, size and digest, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Target-URI: " + "".join(c for c in url if c.isprintable()), f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def records(source: BinaryIO) -> Iterator[bytes]:
    """The records of a gzip file, one stream or many members, without holding the whole of it."""
    inflate, waiting = zlib.decompressobj(_GZIP), bytearray()
    end = None  # where the first record ends, once its header is complete
    while chunk := source.read(1 << 20):
        while chunk:
            waiting += inflate.decompress(chunk)
            chunk = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(_GZIP)
        while True:
            if end is None:
                if (at := waiting.find(b"\r\n\r\n")) < 0:
                    break
                end = at + 4 + int(_fields(bytes(waiting[:at]))["content-length"]) + 4
            if len(waiting) < end:
                break
            yield bytes(waiting[:end])
            del waiting[:end]
            end = None
    if waiting:
        raise ValueError(f"archive ends within a record, {len(waiting)} bytes after the last whole one")


def parse(data: bytes) -> dict[str, object]:
    """A record's page, type, payload size and digest, and what it refers to.

    The digest of a stored payload is computed from it and must be the one recorded.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
    return {
        "page_id": number("warc-record-id"), "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": digest,
        "record_type": fields["warc-type"], "refers_to": number("warc-refers-to"),
    }


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    store.create_dir(path, recursive=True)
    return store, path


def with_targets(pages: DataFrame) -> DataFrame:
    """(page_id, url, html, refers_to): null for pages whose payload is stored.

    Of equal payloads the one with the largest page_id is stored. Only digests
    are grouped; pages that refer to another are then found by their own id.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sums = pages.where(F.length(payload) >= LEAST_SHARED).select("page_id", F.sha1(payload).alias("digest"))
    shared = sums.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = sums.join(shared, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.select("page_id", "url", "html").join(revisits, "page_id", "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html, refers_to) as archives of one gzip stream each; returns (archive)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        names, out, packer, size = [], None, None, 0
        for part in slices(batches, "html"):
            for page in part.to_pylist():
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, packer, size = store.open_output_stream(f"{path}/{names[-1]}", compression=None), zlib.compressobj(3, wbits=_GZIP), 0
                payload = (page["html"] or "").encode()
                out.write(packer.compress(record(page["page_id"], page["url"] or "", payload, page["refers_to"])))
                size += len(payload)
                if size >= ARCHIVE_BYTES:
                    out.write(packer.flush())
                    out = out.close()
        if out is not None:
            out.write(packer.flush())
            out.close()
        yield pa.RecordBatch.from_pydict({"archive": pa.array(names, pa.string())})

    return pages.mapInArrow(run, "archive string")


def normalise(archives: DataFrame, folder: str, to: str) -> DataFrame:
    """Rewrite archives with one gzip member a record; returns the index (archive, offset, length).

    The index of an archive is also written beside it, as a line a record.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, path), (target, new_path) = _open(folder), _open(to)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                new, offsets, lengths, at = f"{uuid.uuid4().hex}.warc.gz", [], [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as source, target.open_output_stream(f"{new_path}/{new}", compression=None) as out:
                    for data in records(source):
                        packer = zlib.compressobj(3, wbits=_GZIP)
                        member = packer.compress(data) + packer.flush()
                        out.write(member)
                        offsets.append(at)
                        lengths.append(len(member))
                        at += len(member)
                with target.open_output_stream(f"{new_path}/{new}.idx", compression=None) as out:
                    out.write("".join(f"{o} {n}\n" for o, n in zip(offsets, lengths, strict=True)).encode())
                yield pa.RecordBatch.from_pydict({"archive": [new] * len(offsets), "offset": pa.array(offsets, pa.int64()), "length": pa.array(lengths, pa.int64())})

    # A task an archive; a fixed number keeps small ones from being joined.
    return archives.repartition(max(1, archives.count()), "archive").mapInArrow(run, "archive string, offset long, length long")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the members that an index names, each from its own offset."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        name, source = None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["archive"] != name:
                    name, source = row["archive"], store.open_input_file(f"{path}/{row['archive']}")
                found.append(parse(zlib.decompress(source.read_at(row["length"], row["offset"]), _GZIP)))
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    return index.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archive (page_id, url, html), normalise the archives, and list every record read back.

    A null html is an empty payload. Each row gets a record of its own, also
    repeated ones. An empty table makes no archive and no rows.
    """
    folder = new_run_dir(pages.sparkSession, "warc")
    whole = staged(write_archives(with_targets(pages), f"{folder}/whole"), "archives")
    return read_records(staged(normalise(whole, f"{folder}/whole", f"{folder}/records"), "index"), f"{folder}/records")
