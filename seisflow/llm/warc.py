"""Write web pages as WARC archives and read archives back.

Archives hold one gzip member per record.  The reader goes through a file
once, front to back: it inflates piece by piece, takes each record by its
content length and checks the digest of its payload, so memory holds one
record at a time.  Pages whose payload an earlier page already has become
``revisit`` records without payload.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import read_table, stored
from seisflow.operators.joins import bounded_broadcast
from seisflow.session import new_work_dir

MIN_REVISIT_BYTES = 100
MAX_BROADCAST_PAYLOADS = 200_000
READ_BYTES = 1 << 20
BATCH_PAYLOAD_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("page_id bigint, target_uri string, record_type string, refers_to bigint, "
           "payload binary, payload_bytes bigint, payload_digest string")


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record_bytes(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` it is a revisit without payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else html)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_page_uri(page_id)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        # A header is one line; white space and control characters are escaped.
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        head.append(f"WARC-Target-URI: {safe}")
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_page_uri(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the list of archives.

    Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one
    with the smallest id is written in full (all of them, if rows repeat that
    id).  A null html is an empty payload.  ``folder`` must be one that every
    executor reaches.  A task that is run again writes a new file; only files
    of finished tasks are listed.
    """
    sized = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("html"))
    sized = sized.withColumn("digest", F.unhex(F.sha2("html", 256)))
    large = sized.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
    firsts = stored(large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select(F.col("digest").alias("first_digest"), "first_id"), "payload-firsts")
    side = bounded_broadcast(firsts, MAX_BROADCAST_PAYLOADS)
    same = (F.col("digest") == F.col("first_digest"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    rows = sized.join(firsts if side is None else side, same, "left").select(
        "page_id", "url", "html", F.hex("digest").alias("digest"), refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, n = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    page, url, html, digest, refers_to = (c[i].as_py() for c in batch.columns)
                    out.write(record_bytes(page, url, html, digest.lower(), refers_to, date))
                    n += 1
        yield pa.RecordBatch.from_pydict({"path": [path.rpartition("/")[2]], "records": [n]})

    return stored(rows.mapInArrow(write, "path string, records bigint"), "archive-list")


def read_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive, given as pieces of its bytes."""
    inflate, text = zlib.decompressobj(31), bytearray()
    head, length = None, 0
    for chunk in chunks:
        while chunk:
            text += inflate.decompress(chunk)
            chunk = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
            while True:
                if head is None:
                    end = text.find(b"\r\n\r\n")
                    if end < 0:
                        break
                    lines = text[:end].decode().split("\r\n")
                    if not lines[0].startswith("WARC/"):
                        raise ValueError("not a WARC record")
                    head = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
                    length = int(head["content-length"])
                    del text[:end + 4]
                if len(text) < length + 4:
                    break
                yield head, bytes(text[:length])
                del text[:length + 4]
                head = None
    if head is not None or text:
        raise ValueError("the archive ends inside a record")


def parse_record(head: dict[str, str], block: bytes) -> tuple:
    """The fields of ``RECORDS``; raises if a response's payload does not match its digest."""
    http, _, payload = block.partition(b"\r\n\r\n")
    declared = head["warc-payload-digest"].removeprefix("sha256:")
    revisit = head["warc-type"] == "revisit"
    if revisit:
        payload, size = None, int(re.search(rb"(?im)^content-length:\s*(\d+)", http)[1])
    else:
        size = len(payload)
        if hashlib.sha256(payload).hexdigest() != declared:
            raise ValueError(f"payload of {head['warc-record-id']} does not match its digest")
    return (_page_id(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"],
            _page_id(head.get("warc-refers-to")) if revisit else None, payload, size, declared)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed archives (column ``path``, relative to ``folder``)."""
    names = [part.split()[0] for part in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for path in (p for b in batches for p in b.column(0).to_pylist()):
            with store.open_input_stream(f"{root}/{path}", compression=None) as file:
                for head, block in read_records(iter(lambda: file.read(READ_BYTES), b"")):
                    rows.append(parse_record(head, block))
                    size += len(block) + 500
                    if size >= BATCH_PAYLOAD_BYTES:
                        yield batch()
                        rows, size = [], 0
        if rows:
            yield batch()

    files = archives.select("path")
    # A file is read by one task; the list itself is tiny, so deal its rows out one by one.
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORDS)


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and tell what each record holds."""
    folder = new_work_dir(spark, "warc")
    archives = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                  "refers_to")
