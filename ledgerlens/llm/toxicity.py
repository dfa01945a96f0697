"""Score documents for toxicity from the characters of their words.

A document's features are its character n-grams (one to five bytes, inside
words), hashed and counted per word. Each feature is scaled by its naive
Bayes log-count ratio, the logarithm of how much more often it occurs in
toxic than in other training documents, and a logistic regression is fitted
on the thousand scaled features that differ most clearly between the two kinds
(after Wang and Manning, "Baselines and Bigrams", 2012).
The regression is trained by MLlib; scoring needs only one weight for each
hashed n-gram, so the n-grams of a word are looked up once for each distinct
word of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import stored
from ledgerlens.llm.tokens import split_words

LONGEST = 5
BUCKETS = 1 << 15
FEATURES = 1000
TRAINING_ROWS = 10_000


def _grams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the word and the bucket of every n-gram that lies within one word."""
    bounds = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset:words.offset + len(words) + 1]
    first, last = int(bounds[0]), int(bounds[-1])
    data = np.frombuffer(words.buffers()[2], dtype=np.uint8)[first:last].astype(np.uint32)
    owner = np.repeat(np.arange(len(words)), np.diff(bounds))
    code = np.zeros(len(data), dtype=np.uint32)
    for n in range(1, min(LONGEST, len(data)) + 1):
        code = code[:len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1:] + np.uint32(1)
        within = owner[:len(code)] == owner[n - 1:]
        mixed = code[within] * np.uint32(0x9E3779B1)
        yield owner[:len(code)][within], (mixed >> np.uint32(16)).astype(np.int64) % BUCKETS


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams in ascending order, and how often each occurs per word."""
    words, _ = split_words(pa.array([text or ""], pa.large_string()))
    if not len(words):
        return np.zeros(0, dtype=np.int64), np.zeros(0)
    counts = np.bincount(np.concatenate([b for _, b in _grams(words)]), minlength=BUCKETS)
    at = np.flatnonzero(counts)
    return at, counts[at] / len(words)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight for each hashed n-gram, and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity of each text; blank and null texts get the intercept's."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        words, first = split_words(texts)
        total = np.zeros(len(texts))
        if len(words):
            coded = pc.dictionary_encode(words)
            own = np.zeros(len(coded.dictionary))
            for word, bucket in _grams(coded.dictionary):
                own += np.bincount(word, weights=self.weights[bucket], minlength=len(own))
            upto = np.concatenate([[0], np.cumsum(own[coded.indices.to_numpy()])])
            total = np.diff(upto[first]) / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(-np.clip(total + self.intercept, -500, 500)))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
          rows: int = TRAINING_ROWS, regularisation: float = 1e-3) -> ToxicityModel:
    """Fit a model on the documents of at most ``rows`` labels, drawn by a hash of ``key``.

    ``label`` is 1 for toxic rows and 0 for others; rows without a label are
    left out. Without examples of both kinds every text scores 1 if there are
    only toxic ones, else 0.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).filter(F.col("_label").isin(0, 1))
    drawn = known.orderBy(F.xxhash64(F.col("_key").cast("string")), "_key").limit(rows)
    sample = docs.select(key, text).join(F.broadcast(drawn), F.col(key) == F.col("_key"))
    sample = stored(sample.select(F.col("_label").alias("label"), F.col(text).cast("string").alias("text"))
                    .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "toxicity-sample")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 3, BUCKETS))  # for each label: rows, sum and sum of squares
        for b in batches:
            for kind, t in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                at, x = features(t.as_py())
                total[kind, 0] += 1
                total[kind, 1, at] += x
                total[kind, 2, at] += x ** 2
        for kind in (0, 1):
            used = np.flatnonzero(total[kind, 0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), kind)), pa.array(used),
                                              *[pa.array(total[kind, i, used]) for i in range(3)]],
                                             names=["label", "bucket", "n", "x", "xx"])

    # Two rows for each bucket, whatever the number of documents.
    sums = sample.mapInArrow(add_up, "label long, bucket long, n double, x double, xx double").groupBy("label", "bucket").agg(
        F.sum("n").alias("n"), F.sum("x").alias("x"), F.sum("xx").alias("xx")).toPandas()
    if sums["label"].nunique() < 2:
        return ToxicityModel(np.zeros(BUCKETS), 500.0 if (sums["label"] == 1).any() else -500.0)
    clean, toxic = (sums[sums["label"] == k].sort_values("bucket")[["n", "x", "xx"]].to_numpy().T for k in (0, 1))
    smooth = 1.0 / (clean[0] + toxic[0])
    ratio = np.log(toxic[1] / toxic[0] + smooth) - np.log(clean[1] / clean[0] + smooth)
    error = np.sqrt(sum(np.maximum(k[2] / k[0] - (k[1] / k[0]) ** 2, 0) / k[0] for k in (clean, toxic)) + smooth ** 2)
    telling = np.sort(np.argsort(-np.abs(toxic[1] / toxic[0] - clean[1] / clean[0]) / error, kind="stable")[:FEATURES])

    def vector(t):
        dense = np.zeros(BUCKETS)
        at, x = features(t)
        dense[at] = x
        return Vectors.dense(dense[telling] * ratio[telling])

    rows_in = sample.select(F.col("label").cast("double").alias("label"), F.udf(vector, VectorUDT())("text").alias("features"))
    fitted = LogisticRegression(maxIter=50, regParam=regularisation).fit(rows_in)
    weights = np.zeros(BUCKETS)
    weights[telling] = fitted.coefficients.toArray() * ratio[telling]
    return ToxicityModel(weights, float(fitted.intercept))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the score of every whole text; an existing column of that name is replaced."""
    docs = docs.drop(out)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            column = b.column(b.schema.get_field_index(text))
            found = [shared.value.scores(column.slice(at, 2000)) for at in range(0, b.num_rows, 2000)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(np.concatenate([*found, np.zeros(0)]))],
                                             names=[*b.schema.names, out])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(add, f"{fields}, `{out}` double")
