"""Select documents that resemble a target corpus by importance resampling.

Two bag-of-n-grams models over hashed words and word pairs are fitted, one on
target examples and one on the whole corpus. A document's importance weight
is the ratio of its probabilities under them. Adding Gumbel noise to the log
weights and keeping the largest sums draws documents without replacement in
proportion to their weights (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.fingerprints import hash_word
from ledgerlens.llm.shared import stored
from ledgerlens.llm.tokens import split_words

BUCKETS = 10_000
TARGET_ROWS = 50_000
SEED = 11


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, and the text each belongs to."""
    words, first = split_words(pc.fill_null(texts.cast(pa.large_string()), ""))
    if not len(words):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    coded = pc.dictionary_encode(words)
    own = np.fromiter((hash_word(w.rstrip()) for w in coded.dictionary.to_pylist()), dtype=np.uint64, count=len(coded.dictionary))
    one = own[coded.indices.to_numpy()]
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    paired = owner[:-1] == owner[1:]
    return (np.concatenate([one, (two ^ two >> np.uint64(31))[paired]]) % np.uint64(BUCKETS)).astype(np.int64), \
        np.concatenate([owner, owner[1:][paired]])


def log_ratios(docs: DataFrame, targets: DataFrame, doc_id: str = "doc_id", text: str = "text",
               target_rows: int = TARGET_ROWS) -> np.ndarray:
    """Log ratio of each bucket's probability under the target model and the corpus model.

    Every document counts for the corpus model. Target examples are the
    documents whose id is in ``targets``, at most ``target_rows`` of them,
    drawn by a hash of the id.
    """
    chosen = targets.select(F.col(doc_id).alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(target_rows)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("_id"), "left").select("text", F.col("_id").isNotNull().alias("target"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), dtype=np.int64)
        for b in batches:
            for at in range(0, b.num_rows, 2000):
                part = b.slice(at, 2000)
                buckets, owner = _grams(part.column(0))
                total[0] += np.bincount(buckets, minlength=BUCKETS)
                total[1] += np.bincount(buckets[part.column(1).to_numpy(zero_copy_only=False)[owner]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, total)], names=["bucket", "corpus", "target"])

    # One row for each bucket, whatever the number of documents.
    sums = rows.mapInArrow(count, "bucket long, corpus long, target long").groupBy("bucket").agg(
        F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas()
    both = np.ones((2, BUCKETS))
    both[:, sums["bucket"]] += sums[["target", "corpus"]].to_numpy().T
    return np.log(both[0] / both[0].sum()) - np.log(both[1] / both[1].sum())


def largest(df: DataFrame, value: str, k: int) -> Column:
    """Condition that holds for the ``k`` rows with the largest ``value`` (a double), and for ties with the last.

    The k-th largest value is found 16 bits at a time, from counts of at most
    65,536 prefixes, so no row is sorted or collected.
    """
    # Values are compared as whole millionths (2^-20), all above zero.
    scaled = F.floor(F.col(value) * (1 << 20)).cast("long") + F.lit(1 << 62)
    low, left = 0, k
    for shift in (48, 32, 16, 0):
        prefix = F.shiftright(scaled, shift)
        inside = df.filter(F.shiftright(scaled, shift + 16) == low) if shift < 48 else df
        counts = sorted(((r["p"], r["n"]) for r in inside.groupBy(prefix.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()), reverse=True)
        for p, n in counts:
            low = p
            if left <= n:
                break
            left -= n
    return scaled >= low


def resample(docs: DataFrame, targets: DataFrame, share: float, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``log_weight`` and ``draw`` of the selected ``share`` of all documents.

    The noise comes from a hash of the id, so a rerun selects the same
    documents. Null and blank texts have log weight 0. An empty table gives an
    empty result.
    """
    ratio = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, targets, doc_id, text))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 2000):
                part = b.slice(at, 2000)
                buckets, owner = _grams(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.bincount(owner, weights=ratio.value[buckets], minlength=part.num_rows).astype(float))],
                    names=["doc_id", "log_weight"])

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id"), 11) + 0.5) / float(1 << 53)
    weighed = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string")).mapInArrow(
        weigh, "doc_id long, log_weight double").withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    k = math.ceil(share * weighed.count())
    return weighed.filter(largest(weighed, "draw", k)) if k else weighed.limit(0)
