"""Token ids of a corpus in compact binary files.

Ids are replaced by their frequency rank, so the commonest take one byte, and
ranks are stored in byte-aligned variable-length form: one control byte holds
the byte lengths of four ranks, and the control bytes stand apart from the
data bytes. A reader therefore finds all lengths with one table lookup and
gathers the values with numpy, without looping over tokens.

A file is a series of blocks. A block holds whole documents and is complete
in itself, with its own rank table, so any block can be decoded alone and the
writer needs only one pass and one block of memory:

    4 bytes   magic
    4 x u32   documents, tokens, distinct ids, data bytes
    u8[]      1 where the document has an id, 0 where it is null
    i64[]     document ids
    u32[]     tokens of each document
    u32[]     rank table: the ids, commonest first
    u8[]      control bytes
    u8[]      data bytes
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shared import file_system, spread, stored
from ledgerlens.llm.tokens import encoder

MAGIC = b"TKB1"
BLOCK_TOKENS = 1 << 20

# For each control byte, the byte lengths of its four values.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads = np.zeros((len(values) + 3) // 4 * 4, dtype=np.uint8)
    quads[:len(values)] = extra
    quads = quads.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return control, values.view(np.uint8).reshape(-1, 4)[used]


def unpack_values(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values behind control and data bytes."""
    lengths = LENGTHS[control].reshape(-1)[:n]
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    values = data[at].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        if not len(longer):
            break
        values[longer] |= data[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def encode_block(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray) -> bytes:
    frequency = np.bincount(ids) if len(ids) else np.zeros(0, dtype=np.int64)
    table = np.argsort(-frequency, kind="stable")[:np.count_nonzero(frequency)].astype("<u4")
    rank = np.zeros(len(frequency), dtype=np.uint32)
    rank[table] = np.arange(len(table), dtype=np.uint32)
    control, data = pack_values(rank[ids])
    known = np.array([d is not None for d in doc_ids], dtype=np.uint8)
    return b"".join([
        MAGIC, struct.pack("<4I", len(doc_ids), len(ids), len(table), len(data)), known.tobytes(),
        np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes(), counts.astype("<u4").tobytes(),
        table.tobytes(), control.tobytes(), data.tobytes()])


def decode_blocks(stream) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, token counts and token ids of each block of an open file."""
    def read(dtype: str, n: int) -> np.ndarray:
        return np.frombuffer(stream.read(n * np.dtype(dtype).itemsize), dtype=dtype)

    while head := stream.read(20):
        if head[:4] != MAGIC:
            raise ValueError("not a block of token ids")
        docs, tokens, distinct, size = struct.unpack("<4I", head[4:])
        known, doc_ids, counts, table = read("u1", docs), read("<i8", docs), read("<u4", docs), read("<u4", distinct)
        control, data = read("u1", (tokens + 3) // 4), read("u1", size)
        ranks = unpack_values(control, data, tokens)
        yield [int(d) if k else None for d, k in zip(doc_ids, known, strict=True)], counts, table[ranks]


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` to each, and write the ids in ascending ``doc_id`` order.

    Returns the list of files, one row each: ``file_no`` (their order),
    ``path``, ``n_tokens`` and ``start`` (tokens in all files before it).
    Each task writes one file under a new name and the list names only the
    files of tasks that succeeded, so retried and speculative tasks leave no
    trace in it. Null texts count as empty, rows with a null id come first,
    rows that share an id are ordered by text. An empty table gives no files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(vocabulary)
        fs, inner = file_system(folder)
        path, total, out = f"{folder}/{uuid.uuid4().hex}.tokens", 0, None
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def flush() -> None:
            out.write(encode_block([d for h in held for d in h[0]], np.concatenate([h[1] for h in held]),
                                   np.concatenate([h[2] for h in held])))
            held.clear()

        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                fs.create_dir(inner, recursive=True)
                out = fs.open_output_stream(f"{inner}/{path.rpartition('/')[2]}")
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, counts = enc.encode(part.column(1))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                held.append((part.column(0).to_pylist(), counts + 1, ids))
                total += len(ids)
                if sum(len(h[2]) for h in held) >= BLOCK_TOKENS:
                    flush()
        if out is not None:
            if held:
                flush()
            out.close()
            yield pa.RecordBatch.from_pydict({"file_no": [TaskContext.get().partitionId()], "path": [path],
                                              "n_tokens": [total]})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInArrow(write, "file_no long, path string, n_tokens long"), "token-files")
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of the files listed by ``write_token_files``.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                fs, inner = file_system(path)
                with fs.open_input_stream(inner) as stream:
                    for doc_ids, counts, ids in decode_blocks(stream):
                        ends = np.cumsum(counts, dtype=np.int64)
                        raw = memoryview(ids.astype("<u4").tobytes())
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(start + ends - counts, pa.int64()),
                            "n_tokens": pa.array(counts, pa.int64()),
                            "ids": pa.array([bytes(raw[4 * (e - c):4 * e]) for e, c in
                                             zip(ends.tolist(), counts.tolist(), strict=True)], pa.binary())})
                        start += int(ends[-1]) if len(ends) else 0

    return spread(files.select("path", "start"), "start").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
