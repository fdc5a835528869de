"""WARC archives of web pages: a writer and a splittable reader.

Each record is a gzip member of its own.  A reader task gets a byte range of a file and
looks for the gzip magic there.  The magic can also occur inside compressed data, so a
candidate counts only if it decompresses to a WARC header.  A task owns the records that
start in its range and reads the last one past the end of the range, so every record is
read once wherever the ranges are cut.

Tasks open archives with Arrow's file systems, which take local, HDFS, S3 and other
addresses.  A task that is run again writes a new file; only files named in the manifest,
which Spark commits, belong to the archive.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.workspace import Workspace
from innkeep.operators.admission import ship_package

REVISIT_BYTES = 1000
RANGE_BYTES = 16 << 20
TASK_BYTES = 64 << 20  # archives read by one task, where there is more than every core can share
MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Adds payload, payload_digest, payload_bytes and refers_to to pages (page_id, url, html).

    Of pages with equal payloads of at least `least` bytes, the one with the largest
    page_id is stored and the others refer to it.  A null html is an empty payload.
    Repeated rows of the stored page are all stored.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")).select(
        "page_id", "url", "payload", F.sha1("payload").alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes")
    )
    shared = (
        hashed.where(F.col("payload_bytes") >= least).groupBy("payload_digest")
        .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("payload_digest", "first")
    )
    # Stored first, so that Spark knows how few they are before it plans the join with all payloads.
    shared = Workspace(pages.sparkSession).keep(shared, "shared")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return hashed.join(shared, "payload_digest", "left").withColumn("refers_to", refers).drop("first")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member holding a response record, or a revisit record without its payload."""
    revisit = refers_to is not None
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{url}')}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "X-Payload-Length": len(payload),
        "X-Page-ID": "" if page_id is None else page_id,
    }
    if revisit:
        head |= {"WARC-Profile": _PROFILE, "X-Refers-To-Page-ID": refers_to}
    body = b"" if revisit else payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(body)}).items())
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + body + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes an archive per task into `folder`; rows (path, bytes) of the archives.

    `pages` comes from `with_revisits`.
    """
    ship_package()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        path, size, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "payload_digest", "refers_to")]
            for row in zip(*columns):
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{path}", compression=None)
                member = record(*row)
                size += len(member)
                out.write(member)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    return pages.select("page_id", "url", "payload", "payload_digest", "refers_to").mapInArrow(run, "path string, bytes long")


class _Member:
    """Decompresses the gzip member at `start`, reading the file as it goes."""

    def __init__(self, source: pa.NativeFile, start: int):
        self.source, self.at, self.text = source, start, b""
        self.engine = zlib.decompressobj(31)

    def more(self) -> bool:
        """Decompresses another part; false at the end of the member or the file."""
        if self.engine.eof:
            return False
        self.source.seek(self.at)
        data = self.source.read(_CHUNK)
        if not data:
            return False
        self.text += self.engine.decompress(data)
        self.at += len(data) - len(self.engine.unused_data)
        return True

    def header(self) -> dict[str, str] | None:
        """The header fields, or nothing if this is no WARC record."""
        try:
            while b"\r\n\r\n" not in self.text:
                if self.text[:5] != b"WARC/"[: len(self.text)] or not self.more():
                    return None
        except zlib.error:
            return None
        head, _, self.text = self.text.partition(b"\r\n\r\n")
        if not head.startswith(b"WARC/"):
            return None
        return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])

    def payload(self, length: int) -> bytes:
        parts = [self.text]
        self.text = b""
        while self.more():
            parts.append(self.text)
            self.text = b""
        return b"".join(parts)[:length]


def records_in(source: pa.NativeFile, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and payload of each record that starts from `start` up to, but not including, `end`."""
    at = start
    while at < end:
        source.seek(at)
        window = source.read(min(_CHUNK, end - at) + len(MAGIC) - 1)
        found = window.find(MAGIC)
        if found < 0:
            at += _CHUNK
            continue
        at += found
        if at >= end:
            return
        member = _Member(source, at)
        if (head := member.header()) is None:
            at += 1
            continue
        yield head, member.payload(int(head["Content-Length"]))
        at = member.at


RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def read_archives(archives: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives (path, bytes) in `folder`, read by byte ranges.

    A stored payload is checked against the digest in its header, and a mismatch fails the job.
    """
    ship_package()
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long")))
    ranges = archives.where("bytes > 0").select("path", starts.alias("start"), F.col("bytes").alias("size"))
    ranges = ranges.select("path", "start", F.least(F.col("start") + range_bytes, F.col("size")).alias("end"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start, end in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "end"))):
                rows, held = [], 0
                with files.open_input_file(f"{root}/{path}") as source:
                    for head, payload in records_in(source, start, end):
                        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        stored = head["WARC-Type"] == "response"
                        if stored and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"payload of page {head['X-Page-ID']} in {path} does not match its digest")
                        number = lambda name: int(head[name]) if head.get(name) else None
                        rows.append((number("X-Page-ID"), head["WARC-Target-URI"], head["WARC-Type"], number("X-Refers-To-Page-ID"),
                                     number("X-Payload-Length"), digest, payload if stored else None))
                        held += len(payload)
                        if held > _CHUNK * 16:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    # Ranges are tiny rows that stand for much work.  A stated number keeps Spark from merging them into one task.
    total = archives.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(archives.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    return ranges.repartition(tasks).mapInArrow(run, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    names = [x.split()[0] for x in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)


def archive(pages: DataFrame) -> tuple[DataFrame, str]:
    """Writes pages (page_id, url, html) to new archives in the shared checkpoint folder: their manifest and folder."""
    work = Workspace(pages.sparkSession)
    folder = f"{work.root}/archives"
    folder = folder if ":" in folder.split("/")[0] else f"file://{folder}"
    return work.keep(write_archives(with_revisits(pages), folder), "manifest"), folder
