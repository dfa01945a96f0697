"""Pack documents into fixed-length training sequences, similar ones side by side.

Each document's hashed bag of tokens is projected to a few random directions,
and the point's place on a Hilbert curve gives one sort key under which
documents with similar words are near each other. A range sort by that key
spreads the corpus over tasks in curve order; each task then lays its
documents end to end and cuts the stream into sequences. The rest at the end
of a task is cut into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import stored
from ledgerlens.llm.tokens import encoder

DIMENSIONS = 3
BITS = 10
SEED = 17
HASHED = 1 << 16


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of integer points, one row each, with ``bits`` bits a coordinate.

    Coordinates are turned step by step from the finest cell's frame to the
    curve's (Skilling, "Programming the Hilbert curve", 2004), for all points at once.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(dims):
            turned = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[axis] ^= swap
    for axis in range(1, dims):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(dims):
            key = key << 1 | (x[axis] >> bit & 1)
    return key


def curve_keys(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Curve key of each document, given all token ids and each document's number of them."""
    directions = np.random.default_rng(SEED).standard_normal((HASHED, DIMENSIONS)).astype(np.float32)
    upto = np.zeros((len(ids) + 1, DIMENSIONS))
    np.cumsum(directions[ids % HASHED], axis=0, out=upto[1:], dtype=np.float64)
    ends = np.cumsum(counts)
    points = (upto[ends] - upto[ends - counts]) / np.sqrt(np.maximum(counts, 1))[:, None]
    cells = (1 << BITS) / (1 + np.exp(-np.clip(points, -30, 30)))
    return hilbert_key(np.minimum(cells.astype(np.int64), (1 << BITS) - 1))


def pack(docs: DataFrame, vocabulary: str, end_id: int, length: int = 4096,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every token of every document in exactly one sequence of at most ``length`` tokens.

    A document's ids are those of its whole text (null counts as empty) with
    ``end_id`` behind them. Returns one row per piece of a document:
    ``doc_id``, ``start`` (its document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` (its place there). Sequences are full, or as long as a
    power of two. Rows with a null or repeated id are documents of their own.
    """
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, counts = enc.encode(part.column(1))
                keys = curve_keys(ids, counts)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                raw, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(counts + 1).tolist()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(keys),
                     pa.array([bytes(raw[4 * a:4 * b]) for a, b in zip([0, *ends], ends, strict=False)], pa.binary())],
                    names=["doc_id", "key", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        held: list[list] = []  # pieces of the sequence being filled
        filled = 0

        def rows(pieces: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), _PIECE_TYPES, strict=True)], names=_PIECE)

        for batch in batches:
            done: list[list] = []
            for d, raw in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                raw = raw.as_buffer()
                n, at = raw.size // 4, 0
                while at < n:
                    take = min(n - at, length - filled)
                    held.append([d, at, take, raw[4 * at:4 * (at + take)].to_pybytes(), n, sequence, filled])
                    at, filled = at + take, filled + take
                    if filled == length:
                        done += held
                        held, filled, sequence = [], 0, sequence + 1
                if len(done) >= 2000:
                    yield rows(done)
                    done = []
            if done:
                yield rows(done)
        if rest := _powers_of_two(held, filled, sequence):
            yield rows(rest)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    tokens = stored(rows.mapInArrow(tokenise, "doc_id long, key long, ids binary"), "packing-tokens")
    along = tokens.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    return along.select("doc_id", "ids").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


_PIECE = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
_PIECE_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


def _powers_of_two(held: list[list], filled: int, sequence: int) -> list[list]:
    """Cut an unfinished sequence into ones whose lengths are powers of two."""
    out, room, at = [], 0, 0
    sequence -= 1
    for d, start, size, raw, n, _, _ in held:
        done = 0
        while done < size:
            if room == 0:
                room, at, sequence = 1 << (filled.bit_length() - 1), 0, sequence + 1
                filled -= room
            take = min(size - done, room)
            out.append([d, start + done, take, raw[4 * done:4 * (done + take)], n, sequence, at])
            done, room, at = done + take, room - take, at + take
    return out
