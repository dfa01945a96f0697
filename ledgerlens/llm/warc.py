"""Write web pages as WARC archives and read them back as tables of payload chunks.

Payloads travel as rows of a record's key, a chunk number and a chunk of
bounded size, in order. The writer streams chunks into gzip members, one for
each record, and the reader streams them out again with a running SHA-256, so
neither holds a whole record. The running digest on a record's last chunk is
that of its whole payload. Equal payloads are stored once: later pages become
revisit records that refer to the first.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import file_system, spread, stored

CHUNK = 1 << 20
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_CHUNKS = ("page_id long, record_type string, refers_to long, payload_bytes long, "
           "chunk long, last boolean, digest string")


def payload_chunks(pages: DataFrame, smallest: int = 100, chunk: int = CHUNK, page_id: str = "page_id",
                   url: str = "url", html: str = "html") -> DataFrame:
    """One row for each page and chunk of its payload, the chunks of a page in order and together.

    Of pages with equal payloads of at least ``smallest`` bytes the one with
    the smallest id is a response and the others are revisits, which have one
    chunk without data. Null html is an empty payload. Pages without an id
    are responses.
    """
    data = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        data.alias("data"), F.octet_length(data).cast("long").alias("payload_bytes"), F.sha2(data, 256).alias("digest"))
    # Only payloads that occur more than once need a partner.
    first = (rows.filter((F.col("payload_bytes") >= smallest) & F.col("page_id").isNotNull()).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    revisit = F.col("first") < F.col("page_id")
    rows = rows.join(first, "digest", "left").withColumn("refers_to", F.when(revisit, F.col("first")))
    stop = F.when(revisit, F.lit(0)).otherwise(F.greatest(F.ceil(F.col("payload_bytes") / chunk) - 1, F.lit(0))).cast("int")
    rows = rows.select("page_id", "url", "payload_bytes", "digest", "refers_to", "data", F.explode(F.sequence(F.lit(0), stop)).alias("chunk"))
    part = F.when(F.col("refers_to").isNull(), F.substring("data", F.col("chunk") * chunk + 1, F.lit(chunk)))
    return rows.select("page_id", "url", "payload_bytes", "digest", "refers_to", "chunk", part.alias("data"))


def write_archives(chunks: DataFrame, folder: str, fetched: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the rows of ``payload_chunks`` as ``.warc.gz`` files and list the files: ``path``, ``records``.

    Each task writes one file under a new name, and only files of tasks that
    succeeded are listed. ``fetched`` is the date put on the records.
    """
    def head(page_id, url, size, digest, refers_to) -> bytes:
        target = "".join(c if 32 < ord(c) < 127 else f"%{b:02X}" if ord(c) < 128 else c
                         for c in url or "" for b in [ord(c)]) or f"urn:page:{page_id}"
        lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
                 f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>", f"WARC-Date: {fetched}",
                 f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {size}",
                 "Content-Type: application/http; msgtype=response"]
        if page_id is not None:
            lines.append(f"X-Page-ID: {page_id}")
        if refers_to is not None:
            lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      f"WARC-Refers-To: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{refers_to}')}>",
                      f"X-Refers-To-Page-ID: {refers_to}"]
        lines.append(f"Content-Length: {len(HTTP) + (size if refers_to is None else 0)}")
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + HTTP

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, inner = file_system(folder)
        name, out, member, records = f"{uuid.uuid4().hex}.warc.gz", None, None, 0

        def end() -> None:
            member.write(b"\r\n\r\n")
            member.close()

        for b in batches:
            for page_id, url, size, digest, refers_to, chunk, data in zip(*b.columns, strict=True):
                if out is None:
                    fs.create_dir(inner, recursive=True)
                    out = fs.open_output_stream(f"{inner}/{name}")
                if chunk.as_py() == 0:
                    if member is not None:
                        end()
                    member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0)
                    member.write(head(page_id.as_py(), url.as_py(), size.as_py(), digest.as_py(), refers_to.as_py()))
                    records += 1
                if data.is_valid:
                    member.write(data.as_buffer())
        if out is not None:
            end()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return stored(chunks.mapInArrow(write, "path string, records long"), "archives")


def read_records(stream, chunk: int = CHUNK) -> Iterator[tuple]:
    """Payload chunks of an open ``.warc.gz`` stream, in order.

    Yields the page's id, record type, the id it refers to, payload length,
    chunk number, whether it is the last, the digest and the data. The digest
    covers the payload up to and including the chunk; for a revisit, which
    has no data, it is the whole payload's.
    """
    with gzip.GzipFile(fileobj=stream) as f:
        while line := f.readline():
            if not line.strip():
                continue
            fields = {}
            while (line := f.readline().strip()):
                name, _, value = line.partition(b":")
                fields[name.decode().lower()] = value.strip().decode()
            left = int(fields["content-length"])
            while (line := f.readline()).strip():
                left -= len(line)
            left -= len(line)
            ids = [int(v) if (v := fields.get(k)) else None for k in ("x-page-id", "x-refers-to-page-id")]
            about = (ids[0], fields["warc-type"], ids[1], int(fields["x-payload-length"]))
            if fields["warc-type"] == "revisit":
                yield *about, 0, True, fields["warc-payload-digest"].partition(":")[2], b""
                continue
            digest, n = hashlib.sha256(), 0
            while True:
                data = f.read(min(chunk, left))
                if left and not data:
                    raise EOFError("record ends before its stated length")
                digest.update(data)
                left -= len(data)
                yield *about, n, left == 0, digest.hexdigest(), data
                n += 1
                if not left:
                    break


def read_archives(files: DataFrame, data: bool = True) -> DataFrame:
    """Chunk table of the listed archives: ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``chunk``, ``last``, ``digest`` (of the payload so far) and, if asked for, ``data``."""
    names = [*(c.split()[0] for c in _CHUNKS.split(", ")), "data"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.binary()]
    width = 8 if data else 7

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], types[i]) for i in range(width)], names=names[:width])

        for b in batches:
            for path in b.column(0).to_pylist():
                fs, inner = file_system(path)
                held, size = [], 0
                with fs.open_input_stream(inner) as stream:
                    for row in read_records(stream):
                        held.append(row if data else row[:7])
                        size += len(row[7]) if data else 0
                        if size >= 4 * CHUNK or len(held) >= 5000:
                            yield batch(held)
                            held, size = [], 0
                if held:
                    yield batch(held)

    return spread(files.select("path"), "path").mapInArrow(read, _CHUNKS + ", data binary" * data)
