"""Web archive records inside ZIP packages: write them, and read any record by range.

A package is a ZIP file whose members are stored, not compressed: a WARC file
of individually gzipped records and an index that says where each record lies.
Reading parses the ZIP's central directory (with its ZIP64 form), finds the
members, and fetches single records by their position in the package.  Nothing
is unpacked, and packages of any size are read in parallel.

Packages are opened through ``pyarrow.fs``, so their folder may be local,
HDFS, S3 or any other store that it supports.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framestream.sources.storage import materialize

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 4 << 20  # neighbouring records are fetched together up to this size
READS_PER_TASK = 4

RECORDS = (
    "package string, record_offset long, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit that keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = "" if page_id is None else page_id
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else f'urn:page:{name}'}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of one record that ``warc_record`` describes."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda key: int(m[0]) if (m := re.search(r"-?\d+", fields.get(key, ""))) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else _digest(payload),
        "payload": None if revisit else payload,
    }


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One package for the partition.  Its name is new in each attempt, and
        only packages named in the result exist for readers."""
        store, path = _open_folder(folder)
        store.create_dir(path)
        name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
        with store.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
                for batch in batches:
                    for row in batch.to_pylist():
                        payload = row["payload"] or b""
                        digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                        record = _gzip(warc_record(row["page_id"], row["url"], payload, digest, row["refers_to"]))
                        member.write(record)
                        index.append(f'{row["page_id"]} {json.dumps({"offset": at, "length": len(record)})}\n')
                        at += len(record)
            with package.open(INDEX_MEMBER, "w", force_zip64=True) as member:
                for i in range(0, len(index), 10_000):
                    member.write("".join(index[i : i + 10_000]).encode())
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)])], ["package", "records"])

    return write


def write_packages(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write each page as a WARC record; returns (package, records) per ZIP file.

    Of pages whose payloads are equal and have at least ``min_revisit_bytes``
    bytes, the one with the smallest id is written in full and the others as
    revisits of it.  A null payload counts as empty.  A page with a null id is
    always written in full; rows repeated with their id are written each.  An
    empty table may write packages without records; other columns are ignored.
    ``folder`` must be one that all executors share.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    names = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "digest")
    repeated = names.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = names.join(repeated.drop("n"), "digest").where("page_id != refers_to").distinct()
    written = rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")
    return materialize(written.mapInArrow(_writer(folder), "package string, records long"))


def zip_members(file, size: int) -> dict[str, tuple[int, int]]:
    """(position, size) of the content of every stored member of a ZIP file."""
    tail_at = max(size - 65_557, 0)  # the end record and the longest comment
    file.seek(tail_at)
    tail = file.read()
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail[end - 20 : end] if end >= 20 else b""
    if locator[:4] == b"PK\6\7":
        file.seek(struct.unpack_from("<Q", locator, 8)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    while directory[at : at + 4] == b"PK\1\2":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_n, extra_n, note_n = struct.unpack_from("<IIHHH", directory, at + 20)
        where, = struct.unpack_from("<I", directory, at + 42)
        after = at + 46 + name_n + extra_n + note_n
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n : at + 46 + name_n + extra_n]
        while len(extra) >= 4:  # field 1 holds, in this order, the values that need 64 bits
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                where = next(wide) if where == 0xFFFFFFFF else where
            extra = extra[4 + n :]
        if method == 0:
            file.seek(where + 26)
            name_n, local_n = struct.unpack("<HH", file.read(4))
            members[name] = (where + 30 + name_n + local_n, full)
        at = after
    return members


def _record_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the index of each package says its records lie, cut into reads."""
    for batch in batches:
        for package in batch["package"].to_pylist():
            store, path = _open_folder(package)
            with store.open_input_file(path) as file:
                members = zip_members(file, file.size())
                data_at, _ = members[WARC_MEMBER]
                index_at, index_size = members[INDEX_MEMBER]
                file.seek(index_at)
                lines = file.read(index_size).decode().splitlines()
            reads: list[list[int]] = []
            for line in lines:
                where = json.loads(line.split(" ", 1)[1])
                start = data_at + where["offset"]
                if not reads or start + where["length"] - reads[-1][0] > READ_BYTES or start != reads[-1][0] + sum(reads[-1][1:]):
                    reads.append([start])
                reads[-1].append(where["length"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([package] * len(reads), pa.string()),
                    pa.array([r[0] for r in reads], pa.int64()),
                    pa.array([r[1:] for r in reads], pa.list_(pa.int64())),
                ],
                ["package", "start", "lengths"],
            )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("package", pa.string()), ("record_offset", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()),
         ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
         ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    for batch in batches:
        for read in batch.to_pylist():
            store, path = _open_folder(read["package"])
            with store.open_input_file(path) as file:
                file.seek(read["start"])
                data = file.read(sum(read["lengths"]))
            rows, at = [], 0
            for length in read["lengths"]:
                record = parse_record(zlib.decompress(data[at : at + length], 31))
                rows.append({"package": read["package"], "record_offset": read["start"] + at} | record)
                at += length
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the ZIP packages named in column ``package``.

    One row per record with its place, page id, URL, type, the page a revisit
    refers to, size and SHA-1 digest (base32) of the full payload, and the
    payload itself (null for revisits).
    """
    ranges = materialize(packages.select("package").mapInArrow(_record_ranges, "package string, start long, lengths array<long>"))
    # the ranges are tiny next to what they make a task read, so their number decides how many tasks there are
    return ranges.repartition(max(1, -(-ranges.count() // READS_PER_TASK))).mapInArrow(_read_records, RECORDS)
