"""Write pages as WARC archives and read archives in parallel.

Every record is a gzip member of its own. A reader task gets a range of bytes,
looks for the magic number of a gzip member, accepts a find only if it decodes
to a WARC header, and owns the records that start within its range.

Archives lie in storage that all executors reach, by any address that Arrow's
file systems know.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.frames import saved, small_side

MAGIC = b"\x1f\x8b\x08"
STEP, BLOCK = 1 << 14, 1 << 20
SPLIT_BYTES = 16 << 20
LEVEL = 4
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _storage(address: str) -> tuple[pafs.FileSystem, str]:
    path = re.sub("^file:/+", "/", address)
    return (pafs.LocalFileSystem(), path) if path.startswith("/") else pafs.FileSystem.from_uri(address)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One response as a gzip member, or a revisit that names the record with the same payload and leaves it out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri or "about:blank")
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, "WARC-Target-URI": uri,
              "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n", LEVEL, mtime=0)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page into new archives under ``folder``; returns their ``path`` and ``size``.

    Of pages with equal payloads the one with the largest id holds it and the
    others revisit it. Null pages have an empty payload. Each task writes a file
    of its own and reports it once complete, so a repeated task leaves at worst
    a file that no row names.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    known = pages.select("id", F.sha1(F.encode("html", "UTF-8")).alias("sha1"))
    holders = known.groupBy("sha1").agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = known.join(holders, "sha1").where("id <> holder").select("id", "holder").distinct()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = _storage(folder)
        storage.create_dir(base, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with storage.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, html, holder in zip(*batch.columns):
                    holder = f"urn:page:{holder}" if holder.is_valid else None
                    size += out.write(made := record(f"urn:page:{page}", url.as_py(), date, html.as_buffer().to_pybytes(), holder)) or len(made)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    return saved(pages.join(small_side(revisits), "id", "left").select("id", "url", "html", "holder").mapInArrow(task, "path string, size long"))


def members(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Decoded gzip members that hold a WARC record and start in the range of bytes."""
    source.seek(start)
    buffer, base, at = source.read(BLOCK), start, 0
    while True:
        at = buffer.find(MAGIC, at)
        if at < 0:
            base, buffer, at = base + max(len(buffer) - 2, 0), buffer[-2:], 0
            more = source.read(BLOCK) if base < end else b""
            if not more:
                return
            buffer += more
            continue
        if base + at >= end:
            return
        member, parts, fed, valid = zlib.decompressobj(31), [], at, True
        while valid and not member.eof:
            if fed == len(buffer):
                more = source.read(BLOCK)
                if not more:
                    break
                base, buffer, fed, at = base + at, buffer[at:] + more, fed - at, 0
            piece = buffer[fed:fed + STEP]
            fed += len(piece)
            try:
                parts.append(member.decompress(piece))
            except zlib.error:
                valid = False
            if valid and len(parts) == 1 and len(parts[0]) >= 5:
                valid = parts[0].startswith(b"WARC/")
        if valid and member.eof and (found := b"".join(parts)).startswith(b"WARC/"):
            yield found
            at = fed - len(member.unused_data)
        else:
            at += 1


def parsed(member: bytes) -> tuple:
    """The fields of ``RECORD`` of one decoded member."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = rest[:int(fields.get("content-length", 0))].partition(b"\r\n\r\n")
    plain = lambda name: fields[name].strip("<>") if name in fields else None
    if fields.get("warc-type") == "revisit":
        stated = re.search(rb"(?im)^content-length: *(\d+)", http)
        return plain("warc-record-id"), "revisit", plain("warc-target-uri"), plain("warc-refers-to"), fields.get("warc-payload-digest", "").removeprefix("sha1:"), int(stated[1]) if stated else None, None
    return plain("warc-record-id"), fields.get("warc-type"), plain("warc-target-uri"), None, digest(payload), len(payload), payload


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives (``path``, ``size``), with the columns of ``RECORD``.

    A revisit has the digest and length of the payload it refers to, and a null
    payload. Bytes between records that are no record are passed over.
    """
    splits = archives.where("size > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    names = [x.split()[0] for x in RECORD.split(", ")]
    schema = pa.schema([(n, {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string())) for n in names])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                storage, at = _storage(path)
                rows, held = [], 0
                with storage.open_input_file(at) as source:
                    for member in members(source, start, start + split_bytes):
                        rows.append(parsed(member))
                        held += len(member)
                        if held > BLOCK:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return splits.repartition(tasks, "path", "start").mapInArrow(task, RECORD)
