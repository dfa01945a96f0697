"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and a vector passes it when their inner product
exceeds a threshold, that is, when the vector lies in a cap around the
direction. Similar vectors tend to pass the same filters. The directions are
all combinations of two small random codes, one for each half of the
coordinates (Becker, Ducas, Gama, Laarhoven, SODA 2016), so the filters that a
vector passes can be listed from the two codes without trying every direction.
Several such products, each under a rotation of its own, leave few pairs
without a common filter.

Vectors that share filters are gathered around leaders and compared exactly,
so only pairs at or above the required cosine are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import spread, stored
from ledgerlens.operators.graph import connected_components

CODES = 16
MISS = 0.002
# Filters to a vector in the table; more make chance meetings rarer and listing slower.
FILTERS_PER_VECTOR = 100
BLOCK_VECTORS = 1000
VECTORS_AT_ONCE = 500


class ProductCode:
    """``size`` x ``size`` random directions: every pair of a word for each half of the rotated coordinates."""

    def __init__(self, dim: int, size: int, seed: int):
        r = np.random.default_rng(seed)
        self.size, self.half = size, dim // 2
        self.rotation = np.linalg.qr(r.normal(size=(dim, dim)))[0]
        words = [r.normal(size=(size, width)) for width in (self.half, dim - self.half) if width]
        self.words = [w / np.linalg.norm(w, axis=1)[:, None] / sqrt(len(words)) for w in words]

    def passed(self, vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and filters for all filters whose inner product with a vector is ``least`` or more."""
        rotated = vectors @ self.rotation
        if len(self.words) == 1:
            row, word = np.nonzero(rotated @ self.words[0].T >= least)
            return row, word
        a, b = rotated[:, :self.half] @ self.words[0].T, rotated[:, self.half:] @ self.words[1].T
        # A word counts only if the best word of the other half lifts it over the threshold.
        row_a, word_a = np.nonzero(a >= least - b.max(axis=1)[:, None])
        row_b, word_b = np.nonzero(b >= least - a.max(axis=1)[:, None])
        held = np.bincount(row_b, minlength=len(vectors))
        first, each = np.cumsum(held) - held, held[row_a]
        at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(first[row_a], each)
        row, left, right = np.repeat(row_a, each), np.repeat(word_a, each), word_b[at]
        over = a[row, left] + b[row, right] >= least
        return row[over], left[over] * self.size + right[over]


def threshold(code: ProductCode, cosine: float, miss: float, pairs: int = 2000) -> float:
    """The highest filter threshold at which at most ``miss`` of random pairs at ``cosine`` share no filter."""
    dim = len(code.rotation)
    r = np.random.default_rng(0)
    a, b = unit(r.normal(size=(pairs, dim))), r.normal(size=(pairs, dim))
    if dim > 1:
        b = cosine * a + sqrt(1 - cosine ** 2) * unit(b - (a * b).sum(axis=1)[:, None] * a)
    else:
        b = a
    least = 1.0
    while least > -1:
        least -= 0.01
        (row_a, filter_a), (row_b, filter_b) = code.passed(a, least), code.passed(b, least)
        met = np.intersect1d(row_a * code.size ** 2 + filter_a, row_b * code.size ** 2 + filter_b) // code.size ** 2
        if len(np.unique(met)) >= (1 - miss) * pairs:
            break
    return least


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one, scaled first so that no square over- or underflows."""
    scaled = vectors / np.abs(vectors).max(axis=1)[:, None]
    return scaled / np.linalg.norm(scaled, axis=1)[:, None]


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return unit(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1))


def filters(vectors: DataFrame, dim: int, n: int, cosine: float, miss: float) -> DataFrame:
    """``node, filter`` for all filters that the ``n`` rows of ``vectors`` (``node, vector``) pass."""
    size = ceil(sqrt(FILTERS_PER_VECTOR * n))
    least = threshold(ProductCode(dim, size, 0), cosine, miss ** (1 / CODES))

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = [ProductCode(dim, size, k) for k in range(CODES)]
        for b in batches:
            for at in range(0, b.num_rows, VECTORS_AT_ONCE):
                some = b.slice(at, VECTORS_AT_ONCE)
                nodes, matrix = some.column("node").to_numpy(), _matrix(some.column("vector"))
                for k, code in enumerate(codes):
                    row, found = code.passed(matrix, least)
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[row]), pa.array(found * CODES + k)], names=["node", "filter"])

    return spread(vectors.select("node", "vector"), "node").mapInArrow(passed, "node long, filter long")


def _compared(pairs: DataFrame, cosine: float) -> DataFrame:
    """``node, n, root`` for the members of two blocks ``a`` and ``b``: links into the other block, and one node they connect to."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                a, b = (batch.column(c)[i].values for c in ("a", "b"))
                same = batch.column("same")[i].as_py()
                linked = _matrix(a.field("vector")) @ _matrix(b.field("vector")).T >= cosine
                if same:
                    np.fill_diagonal(linked, False)
                if not linked.any():
                    continue
                (node_a, n_a), (node_b, n_b) = ([x.field(c).to_numpy() for c in ("node", "copies")] for x in (a, b))
                # The smallest node reachable within the two blocks.
                top = np.iinfo(np.int64).max
                root_a, root_b, before = node_a, node_b, None
                while before is None or (before != root_a).any():
                    before = root_a
                    root_b = np.minimum(root_b, np.where(linked, root_a[:, None], top).min(axis=0))
                    root_a = np.minimum(root_a, np.where(linked, root_b, top).min(axis=1))
                out.append((node_a, linked @ n_b, root_a))
                if not same:
                    out.append((node_b, n_a @ linked, root_b))
            if out:
                node, n, root = (np.concatenate(x) for x in zip(*out, strict=True))
                hit = n > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[hit]) for x in (node, n, root)], names=["node", "n", "root"])

    return pairs.select("a", "b", "same").mapInArrow(compare, "node long, n long, root long")


def links(vectors: DataFrame, dim: int, n: int, cosine: float, miss: float = MISS, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """``node, n, root`` rows: ``n`` adds up to a node's links, ``node, root`` edges connect all linked nodes.

    ``vectors`` has distinct ``vector`` values with their ``node`` and
    ``copies``. A vector's leader is the smallest node that shares a filter
    with it or with which it shares one's smallest member, so a large group
    of near copies has few leaders. Leaders that meet in a filter have their
    followers compared once, in blocks.
    """
    passed = stored(filters(vectors, dim, n, cosine, miss), "filters")
    lead = passed.groupBy("filter").agg(F.min("node").alias("lead"), F.count(F.lit(1)).alias("held")).filter("held > 1")
    met = passed.join(lead.select("filter", "lead"), "filter")
    leaders = stored(met.groupBy("node").agg(F.min("lead").alias("leader")), "leaders")
    groups = stored(met.select("filter", "node").join(leaders, "node").select("filter", "leader").distinct(), "groups")
    x, y = groups.alias("x"), groups.alias("y")
    across = x.join(y, (F.col("x.filter") == F.col("y.filter")) & (F.col("x.leader") < F.col("y.leader"))).select(
        F.col("x.leader").alias("p"), F.col("y.leader").alias("q")).distinct()

    sizes = leaders.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_vectors)).alias("blocks"))
    followers = leaders.join(sizes, "leader").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    blocks = stored(followers.join(vectors, "node").groupBy("leader", "block").agg(
        F.collect_list(F.struct("node", "copies", "vector")).alias("held")), "blocks")
    within = sizes.select(F.col("leader").alias("p"), F.col("leader").alias("q"))
    a = blocks.select(F.col("leader").alias("p"), F.col("block").alias("i"), F.col("held").alias("a"))
    b = blocks.select(F.col("leader").alias("q"), F.col("block").alias("j"), F.col("held").alias("b"))
    pairs = across.unionByName(within).join(a, "p").join(b, "q").filter("p < q or i <= j")
    return _compared(pairs.withColumn("same", F.expr("p = q and i = j")).filter("not same or size(a) > 1"), cosine)


def near_duplicates(table: DataFrame, cosine: float = 0.95, miss: float = MISS, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``table``.

    Two vectors are linked when their cosine is ``cosine`` or more; a pair
    right at that value is missed with a chance of ``miss``, closer ones
    less often. ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the row that has it. Equal vectors are compared as one.

    A vector that is null, zero, or has null or non-finite components links
    with nothing. Shorter vectors count as ending in zeros. A row with a null
    id takes part but never names a component; rows may repeat ids.
    """
    v = F.col("vector")
    usable = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("vector")).select(
        "vec_id", F.when(usable, v).alias("vector"))
    # Two independent hashes stand for a vector, so that it need not be sorted or joined on itself.
    rows = rows.withColumn("key", F.when(v.isNotNull(), F.struct(F.xxhash64("vector").alias("x"), F.xxhash64(F.lit(1), "vector").alias("y"))))
    distinct = stored(rows.filter("vector is not null").groupBy("key").agg(
        F.first("vector").alias("vector"), F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")
    size = distinct.agg(F.max(F.size("vector")).alias("dim"), F.count(F.lit(1)).alias("n")).first()
    if not size["n"]:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    zeros = F.array_repeat(F.lit(0).cast(distinct.schema["vector"].dataType.elementType), size["dim"] - F.size("vector"))
    even = distinct.withColumn("vector", F.when(F.size("vector") == size["dim"], v).otherwise(F.concat(v, zeros)))

    found = stored(links(even.select("node", "copies", "vector"), size["dim"], size["n"], cosine, miss), "links")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    joined = connected_components(found.filter("node != root").select(F.col("node").alias("src"), F.col("root").alias("dst")).distinct())
    whole = distinct.select("node", "key", "least_id", "copies").join(counts, "node", "left").join(joined, "node", "left").select(
        "key", "least_id", F.coalesce("component_id", "node").alias("group"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    names = whole.groupBy("group").agg(F.min("least_id").alias("component_id"))
    known = whole.join(names, "group").select("key", "n_links", "component_id")
    out = rows.select("vec_id", "key").join(known, "key", "left")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
                      F.col("vec_id").eqNullSafe(component).alias("kept"))
