"""Web archives in ZIP packages, and reading records from them in place.

A package is a ZIP file with two members kept uncompressed: ``archive/data.warc.gz``
(WARC records, each a gzip member of its own) and ``indexes/index.jsonl`` (offset and
length of each record). The reader takes the end of the package, the central
directory there (the ZIP64 one where there is one) and the index, and then fetches
each record by its range. Nothing is unpacked to disk.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.shared_files import locate, one_task_each, put

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Signatures and sizes of the fixed parts of ZIP's closing records and file headers.
END, END_SIZE = b"PK\x05\x06", 22
LOCATOR, LOCATOR_SIZE = b"PK\x06\x07", 20
ENTRY, ENTRY_SIZE = b"PK\x01\x02", 46
LOCAL_SIZE = 30
LONGEST_COMMENT = 65535


def warc_record(page: dict, captured_at: str) -> bytes:
    """One page as a gzipped record; a revisit keeps the HTTP header and leaves out the payload."""
    payload = (page["html"] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": captured_at,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["url"] is not None:
        head["WARC-Target-URI"] = "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in page["url"])
    if revisit:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(record: bytes) -> dict:
    """The fields of one gzipped record; raises ValueError if a payload doesn't match its digest."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: None if (x := fields[name][10:-1]) == "None" else int(x)
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To") if revisit else None,
        "payload_bytes": size,
        "payload_digest": digest.hex(),
        "payload": None if revisit else payload,
    }


def package(records: list[bytes]) -> bytes:
    """A package that holds the given records."""
    index, at = [], 0
    for record in records:
        index.append(json.dumps({"offset": at, "length": len(record)}))
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as members:
        members.writestr(zipfile.ZipInfo(DATA), b"".join(records))
        members.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
    return out.getvalue()


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Offset and size of each uncompressed member, from the central directory."""
    size = file.size()
    tail_at = max(0, size - END_SIZE - LONGEST_COMMENT - LOCATOR_SIZE)
    tail = bytes(file.read_at(size - tail_at, tail_at))
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP package")
    directory_size, directory_at = struct.unpack_from("<II", tail, end + 12)
    if tail[max(0, end - LOCATOR_SIZE) : end].startswith(LOCATOR):
        (wide_at,) = struct.unpack_from("<Q", tail, end - LOCATOR_SIZE + 8)
        directory_size, directory_at = struct.unpack_from("<QQ", bytes(file.read_at(56, wide_at)), 40)
    directory = bytes(file.read_at(directory_size, directory_at))
    members, at = {}, 0
    while directory.startswith(ENTRY, at):
        method, packed, plain = struct.unpack_from("<H8xII", directory, at + 10)
        name_size, extra_size, comment_size = struct.unpack_from("<HHH", directory, at + 28)
        (header_at,) = struct.unpack_from("<I", directory, at + 42)
        name_at = at + ENTRY_SIZE
        name = directory[name_at : name_at + name_size].decode()
        extra = directory[name_at + name_size : name_at + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:
                # 64-bit values follow for those fields, in this order, that hold only ones.
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                plain, packed, header_at = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header_at))
            extra = extra[4 + length :]
        if method == 0:
            local = struct.unpack_from("<HH", bytes(file.read_at(LOCAL_SIZE, header_at)), 26)
            members[name] = (header_at + LOCAL_SIZE + sum(local), plain)
        at = name_at + name_size + extra_size + comment_size
    return members


def read_records(file) -> Iterator[dict]:
    """The records of a package, each fetched by its range."""
    members = stored_members(file)
    data_at, _ = members[DATA]
    index_at, index_size = members[INDEX]
    for line in bytes(file.read_at(index_size, index_at)).splitlines():
        entry = json.loads(line)
        yield parse_record(bytes(file.read_at(entry["length"], data_at + entry["offset"])))


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the page that holds the same payload.

    Of equal payloads of at least ``least_bytes`` the one with the largest page_id is
    kept and the others refer to it. Only digests are grouped; the pages themselves
    move once, by page_id, so a payload that many pages share makes no large task.
    A page without an id, or repeated with the same id, is always kept.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.filter(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("digest"))
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = digests.join(kept, "digest").filter("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.select("page_id", "url", "html").join(revisits, "page_id", "left")


def write_packages(
    pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", package_bytes: int = 64_000_000
) -> DataFrame:
    """Write ``pages`` (page_id, url, html, refers_to) to packages in ``folder``; returns their list.

    A null html is an empty payload. The pages carry no time of capture, so the
    caller gives one date for all.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def finish() -> pa.RecordBatch:
            name = f"{folder}/{part:07d}-{number:05d}.wacz"
            put(name, package(held))
            return pa.RecordBatch.from_pylist([{"file": name, "n_records": len(held)}])

        for page in (row for batch in batches for row in batch.to_pylist()):
            held.append(warc_record(page, captured_at))
            size += len(held[-1])
            if size >= package_bytes:
                yield finish()
                number, held, size = number + 1, [], 0
        if held:
            yield finish()

    files = pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "file string, n_records long")
    files.write.parquet(f"{folder}/packages.parquet")
    return pages.sparkSession.read.parquet(f"{folder}/packages.parquet")


def read_packages(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the packages in ``folder``; without ``payloads`` that column stays null."""
    schema = (
        "page_id long, url string, record_type string, refers_to long, "
        "payload_bytes long, payload_digest string, payload binary"
    )
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    fields = pa.schema([(part.split()[0], kind) for part, kind in zip(schema.split(", "), kinds, strict=True)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            store, path = locate(name)
            with store.open_input_file(path) as file:
                held, size = [], 0
                for record in read_records(file):
                    size += record["payload_bytes"]
                    held.append(record if payloads else record | {"payload": None})
                    if size >= 16_000_000:
                        yield pa.RecordBatch.from_pylist(held, fields)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, fields)

    return one_task_each(spark.read.parquet(f"{folder}/packages.parquet")).mapInArrow(read, schema)


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` in ``folder``, repeated payloads once, and list what the archive holds."""
    write_packages(mark_revisits(pages), folder)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    return read_packages(pages.sparkSession, folder, payloads=False).select(*columns)
