"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints are joined by the generalised pigeonhole principle (Qin et al.,
"GPH: Similarity Search in Hamming Space", ICDE 2018). The 64 bits are dealt
into partitions that keep correlated bits together. For each fingerprint,
dynamic programming picks a distance threshold for every partition so that
the expected number of probes and candidates is least, while any fingerprint
in reach must still be within the threshold of at least one partition. The
fingerprint probes all values within those thresholds, and every candidate is
verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import stored
from ledgerlens.operators.graph import connected_components

SEED = 42
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# ASCII capitals in lower case, white-space bytes as blanks.
PLAIN = bytes(32 if c in WHITE_SPACE else c + 32 if 65 <= c <= 90 else c for c in range(256))
HASHES_AT_ONCE = 1 << 16
BLOCK_BITS = 8
# Above so many fingerprints with one partition value, linking through
# midpoints costs less than comparing them all.
CROWDED = 20_000
# A probe is shuffled and sorted, which costs about as much as comparing so many fingerprints.
PROBE_COST = 100


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64 bits, each set when it is set in more than half of the hashes of the text's word shingles.

    A text of fewer words has one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    ends = np.cumsum(lengths)
    starts = ends - lengths
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:] - 1
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        some = slice(at, min(n, at + HASHES_AT_ONCE))
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(starts[some].tolist(), last[some].tolist(), strict=True)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        compute, "doc_id long, fingerprint long")


def _bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(fps.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _summed(prints: DataFrame, shape: tuple[int, ...], count) -> np.ndarray:
    """The sum of ``count(fingerprints)``, an array of fixed shape, over all fingerprints."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype=np.int64)
        for b in batches:
            total += count(b.column(0).to_numpy())
        flat = total.reshape(-1)
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], names=["at", "n"])

    out = np.zeros(int(np.prod(shape)), dtype=np.int64)
    for r in prints.select("fingerprint").mapInArrow(per_task, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        out[r["at"]] = r["n"]
    return out.reshape(shape)


def partition_count(n: int, distance: int) -> int:
    """The number of partitions with the fewest probes and candidates for ``n`` evenly spread fingerprints."""
    def cost(m: int) -> float:
        spare = distance + 1
        reach = [spare // m + (i < spare % m) - 1 for i in range(m)]
        return sum(comb(64 // m, d) for t in reach for d in range(t + 1)) * (PROBE_COST + n / 2 ** (64 // m))

    return min(range(2, min(8, distance + 1) + 1), key=cost) if distance else 1


def correlated_groups(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the 64 bits into ``parts`` groups, each grown from a bit by adding the most correlated ones.

    ``together[i, j]`` counts the fingerprints with bits i and j both set.
    """
    p = together / max(n, 1)
    mean = np.diag(p)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    r = np.abs((p - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(r, 0)
    left, groups = set(range(64)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(sorted(left), key=lambda b: r[b, sorted(left)].max())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: r[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _values(bits: np.ndarray, group: list[int]) -> np.ndarray:
    return bits[:, group].astype(np.int64) @ (1 << np.arange(len(group), dtype=np.int64))


def _thresholds(bits: np.ndarray, groups: list[list[int]], near: np.ndarray, n: int, distance: int) -> np.ndarray:
    """For each fingerprint and partition the distance to probe, -1 for none.

    Thresholds plus one add up to ``distance`` + 1. ``near[b, v, d]`` is the
    share of fingerprints whose b-th block of bits differs from v in d bits;
    blocks of a partition are taken as independent.
    """
    rows, block, costs = len(bits), 0, []
    for group in groups:
        share = np.zeros((rows, distance + 1))
        share[:, 0] = 1
        for at in range(0, len(group), BLOCK_BITS):
            own = near[block, _values(bits, group[at:at + BLOCK_BITS])]
            share = np.stack([sum(share[:, k] * own[:, d - k] for k in range(d + 1)) for d in range(distance + 1)], axis=1)
            block += 1
        probes = np.cumsum([comb(len(group), d) for d in range(distance + 1)])
        costs.append(np.concatenate([np.zeros((rows, 1)), PROBE_COST * probes + n * np.cumsum(share, axis=1)], axis=1))
    best, picked = costs[0], []
    for cost in costs[1:]:
        options = np.stack([np.stack([best[:, s - k] + cost[:, k] if k <= s else np.full(rows, np.inf)
                                      for k in range(distance + 2)], axis=1) for s in range(distance + 2)], axis=1)
        picked.append(options.argmin(axis=2))
        best = options.min(axis=2)
    out, spare = np.zeros((rows, len(groups)), dtype=np.int64), np.full(rows, distance + 1)
    for i in range(len(groups) - 1, 0, -1):
        out[:, i] = picked[i - 1][np.arange(rows), spare]
        spare = spare - out[:, i]
    out[:, 0] = spare
    return out - 1


def _masks(width: int, distance: int) -> np.ndarray:
    """Every value of ``width`` bits with at most ``distance`` of them set."""
    return np.array([sum(1 << b for b in c) for d in range(distance + 1) for c in combinations(range(width), d)],
                    dtype=np.uint64).view(np.int64)


def links(prints: DataFrame, distance: int, crowded: int = CROWDED) -> DataFrame:
    """Links ``src, dst`` that connect all fingerprints differing in at most ``distance`` bits.

    ``prints`` has distinct ``fingerprint`` values, each with a ``node``.
    Where more than ``crowded`` fingerprints share a partition value, they are
    not compared pair by pair: two fingerprints within an even distance have a
    midpoint within half of it from both, so linking everything around a
    midpoint to its smallest node connects the same fingerprints.

    Both sides of the joins hold many rows for each fingerprint. Spark expects
    no more than it reads and would broadcast them, hence the merge hints.
    """
    n = prints.count()
    parts = partition_count(n, distance)
    groups = correlated_groups(_summed(prints, (64, 64), lambda f: (lambda b: b.T @ b)(_bits(f).astype(np.float32)).astype(np.int64)),
                               n, parts)
    blocks = [g[at:at + BLOCK_BITS] for g in groups for at in range(0, len(g), BLOCK_BITS)]
    held = _summed(prints, (len(blocks), 1 << BLOCK_BITS), lambda f: (lambda b: np.stack(
        [np.bincount(_values(b, g), minlength=1 << BLOCK_BITS) for g in blocks]))(_bits(f))) / max(n, 1)
    apart = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256))
    near = np.stack([held @ (apart == d) for d in range(distance + 1)], axis=2)
    masks = [[_masks(len(g), t) for t in range(distance + 1)] for g in groups]

    def keys(probe: bool):
        def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                fps, nodes = b.column(0).to_numpy(), b.column(1).to_numpy()
                bits = _bits(fps)
                reach = _thresholds(bits, groups, near, n, distance) if probe else np.zeros((len(fps), parts), dtype=np.int64)
                for i, group in enumerate(groups):
                    values = _values(bits, group)
                    for t in range(distance + 1):
                        who = np.flatnonzero(reach[:, i] == t)
                        step = max(1, 200_000 // len(masks[i][t]))
                        for at in range(0, len(who), step):
                            w = who[at:at + step]
                            key = (values[w, None] ^ masks[i][t]).reshape(-1) * parts + i
                            k = len(masks[i][t])
                            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.repeat(fps[w], k)),
                                                              pa.array(np.repeat(nodes[w], k))], names=["key", "f", "node"])
        return compute

    rows = prints.select("fingerprint", "node")
    index = rows.mapInArrow(keys(False), "key long, f long, node long")
    probes = rows.mapInArrow(keys(True), "key long, f long, node long")
    found = []
    if distance % 2 == 0:
        crowds = index.groupBy("key").count().filter(F.col("count") > crowded).select("key").checkpoint()
        if not crowds.isEmpty():
            members = index.unionByName(probes).join(crowds, "key", "left_semi").select("f", "node").distinct()
            around = F.array(*[F.lit(int(m)) for m in _masks(64, distance // 2)])
            middle = members.select("node", F.explode(F.transform(around, lambda m: m.bitwiseXOR(F.col("f")))).alias("middle"))
            centre = middle.groupBy("middle").agg(F.min("node").alias("dst"), F.count(F.lit(1)).alias("n")).filter("n > 1")
            found.append(middle.join(centre.hint("merge"), "middle").select(F.col("node").alias("src"), "dst").distinct())
            probes = probes.join(crowds, "key", "left_anti")
    a, b = probes.alias("a"), index.alias("b").hint("merge")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.f") > F.col("b.f"))
                   & (F.bit_count(F.col("a.f").bitwiseXOR(F.col("b.f"))) <= distance))
    found.append(pairs.select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")))
    return found[0] if len(found) == 1 else found[0].unionByName(found[1])


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, crowded: int = CROWDED,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest id that can be reached
    over links. Equal fingerprints are joined as one, so a text copied a
    million times costs no more than one text. Null and blank texts share
    fingerprint 0. A null id takes part but never names a component.
    """
    prints = stored(fingerprints(docs, shingle, doc_id, text), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).filter("node is not null").checkpoint()
    linked = connected_components(links(distinct, distance, crowded))
    parents = distinct.join(linked, "node", "left").select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(parents, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
