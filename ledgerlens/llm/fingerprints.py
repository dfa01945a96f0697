"""MinHash fingerprints of documents, and near-duplicates found by signature bands.

A document's five-word shingles are hashed, and each of 64 universal hash
functions (a * x + b over 64 bits, upper half) keeps its smallest value, in
numpy over many shingles at once. The share of equal values in two
fingerprints estimates the Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import stored
from ledgerlens.operators.graph import connected_components

SHINGLE = 5
FUNCTIONS = 64
BANDS = 16
BLOCK = 1000
_random = np.random.default_rng(5)
_A = _random.integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_B = _random.integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64)


def shingle_hashes(text: str) -> np.ndarray:
    """A hash of each run of five words in lower case; of all words if there are fewer, of none if there are none."""
    from xxhash import xxh3_64_intdigest

    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    one = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = max(1, len(words) - SHINGLE + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(min(SHINGLE, len(words))):
        out = out * np.uint64(0x9E3779B97F4A7C15) + one[k:k + n]
        out ^= out >> np.uint64(29)
    return out


def hash_word(word: str) -> int:
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(word)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function; all ones for no shingles."""
    out = np.full(FUNCTIONS, 0xFFFFFFFF, dtype=np.uint32)
    hashes = np.unique(hashes)
    for at in range(0, len(hashes), 2048):
        values = (hashes[at:at + 2048] * _A[:, None] + _B[:, None]) >> np.uint64(32)
        out = np.minimum(out, values.min(axis=1).astype(np.uint32))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.mean(a == b))


def edited_pairs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document, the document after it, and an edited text made from both.

    In the edited text the last quarter of the characters gives way to the
    first as many of the next document by id (the first follows the last).
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null texts are
    empty; rows with a null id come first; rows sharing an id follow each
    other by text.

    Documents are dealt into ranges of ids and each range also gets the first
    document of the next one, so every task has all the neighbours it needs.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 10_000)).first()[0] or []
    # A null id sorts below all others.
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300))
    splits = [-float("inf"), *sorted({float(c) for c in cuts}), float("inf")]
    splits = splits if len(splits) > 2 else [-float("inf"), 0.0, float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_place", outputCol="_range").transform(rows.withColumn("_place", place))
    ranged = ranged.withColumn("_range", F.col("_range").cast("int"))
    # One row for each range: where its first document is needed again.
    firsts = sorted((r["_range"], r["place"]) for r in ranged.groupBy("_range").agg(F.min("_place").alias("place")).collect())
    needed: list[Column] = [F.struct(F.col("_range").alias("range"), F.lit(0).alias("next"))]
    again = {place: firsts[i - 1][0] for i, (_, place) in enumerate(firsts)}
    if again:
        also = spark.createDataFrame([(p, r) for p, r in again.items()], "_place double, _before int")
        ranged = ranged.join(F.broadcast(also), "_place", "left")
        needed.append(F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("range"), F.lit(1).alias("next"))))
    dealt = ranged.select("doc_id", "text", F.explode(F.array_compact(F.array(*needed))).alias("to")).select(
        "to.range", "to.next", "doc_id", "text")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last_range, done = None, None, False
        out: list[tuple] = []
        for b in batches:
            for part, following, d, t in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if part != last_range:
                    held, last_range, done = None, part, False
                if done:
                    continue
                own = (d, t, signature(shingle_hashes(t)))
                if held is not None:
                    out.append(_compared(held, own))
                held, done = own, bool(following)
            if out:
                yield _batch(out)
                out = []

    return dealt.repartition(n, "range").sortWithinPartitions("range", "next", F.col("doc_id").asc_nulls_first(), "text").mapInArrow(
        compute, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def _compared(own: tuple, following: tuple) -> tuple:
    (d, text, mine), (_, other, theirs) = own, following
    cut = len(text) // 4
    edited = text[:len(text) - cut] + other[:cut]
    changed = signature(shingle_hashes(edited))
    return (d, len(text), hashlib.sha256(edited.encode()).hexdigest(), mine.tobytes().hex(), changed.tobytes().hex(),
            likeness(mine, changed), likeness(mine, theirs))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                             "near_edited", "near_next"])


def similar_documents(docs: DataFrame, similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id of the documents it is linked to.

    Documents whose fingerprints agree in a whole band of four values are
    compared, each with each, and linked if their shingle sets have at least
    the given Jaccard similarity. Equal shingle sets count as one.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [np.unique(shingle_hashes(t.as_py() or "")) for t in b.column(1)]
            bands = [signature(s).reshape(BANDS, -1) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array([[hash_word(x.tobytes().hex()) >> 1 for x in band] for band in bands], pa.list_(pa.int64()))],
                names=["doc_id", "shingles", "bands"])

    rows = stored(docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(
        compute, "doc_id long, shingles array<long>, bands array<long>"), "minhash")
    same = F.struct(F.xxhash64("shingles"), F.xxhash64(F.lit(1), "shingles"))
    keyed = stored(rows.select("doc_id", same.alias("same")), "minhash-keys")
    sets = stored(rows.withColumn("same", same).groupBy("same").agg(
        F.min("doc_id").alias("node"), F.first("shingles").alias("shingles"), F.first("bands").alias("bands")).filter("node is not null"),
        "minhash-sets")
    members = sets.select("node", F.size("shingles").alias("n"), F.posexplode("bands").alias("band", "value"))
    pairs = stored(band_pairs(stored(members, "minhash-bands"), similarity), "minhash-pairs")
    a, b = (sets.select(F.col("node").alias(k), F.col("shingles").alias(f"{k}_set")) for k in ("node", "other"))
    common = F.size(F.array_intersect("node_set", "other_set"))
    union = F.size("node_set") + F.size("other_set") - common
    edges = pairs.join(a, "node").join(b, "other").filter(common >= F.lit(similarity) * union).select(
        F.col("node").alias("src"), F.col("other").alias("dst"))
    classes = sets.select("same", "node").join(connected_components(edges), "node", "left").select(
        "same", F.coalesce("component_id", "node").alias("class_id"))
    return keyed.join(classes, "same", "left").select("doc_id", "class_id")


def band_pairs(members: DataFrame, similarity: float, block: int = BLOCK) -> DataFrame:
    """Each ``node, other`` that share a band's value and whose numbers of shingles ``n`` allow the similarity.

    A large band is dealt into blocks of about ``block`` members, and each two
    blocks meet under a key of their own, so no task has a whole band.
    """
    bands = members.groupBy("band", "value").agg(F.count(F.lit(1)).alias("size")).filter("size > 1").select(
        "band", "value", F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    dealt = members.join(bands, ["band", "value"]).withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)")).withColumn(
        "met", F.explode(F.expr("sequence(0, blocks - 1)")))
    key = ["band", "value", "low", "high"]
    a = dealt.filter("own <= met").select("band", "value", F.col("own").alias("low"), F.col("met").alias("high"), "node", "n")
    b = dealt.filter("met <= own").select("band", "value", F.col("met").alias("low"), F.col("own").alias("high"),
                                          F.col("node").alias("other"), F.col("n").alias("m"))
    near = F.least("n", "m") >= F.lit(similarity) * F.greatest("n", "m")
    return a.join(b, key).filter("low < high or node > other").filter(near).select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
