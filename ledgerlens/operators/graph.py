"""Graph algorithms as iterated DataFrame joins and aggregations.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
which converge in a logarithmic number of rounds whatever the diameter.
PageRank iterates the weighted power method. Both cut the plan lineage with
reliable checkpoints in the cluster's checkpoint directory, so a lost
executor costs at most the work since the last checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.sinks import remove_path, shared_dir

# A small graph is kept in few buckets: every step has a task for each.
LINKS_PER_BUCKET = 100_000


class _BucketedScratch:
    """Bucketed tables written for one computation under the shared folder.

    A bucketed table's scan reports its hash partitioning every time it is
    read, which checkpoint and cache reads do not keep once a plan uses them
    more than once. The tables and their files are removed by ``drop``.
    """

    def __init__(self, spark, buckets: int):
        self.spark = spark
        self.buckets = buckets
        self.root = f"{shared_dir(spark)}/scratch/{uuid.uuid4().hex}"
        self.names: list[str] = []

    def table(self, df: DataFrame, key: str, label: str) -> DataFrame:
        name = f"ledgerlens_{label}_{uuid.uuid4().hex[:12]}"
        # Repartitioning on the bucket key first leaves one file per bucket
        # instead of one per bucket and writer task.
        (df.repartition(self.buckets, key).write.bucketBy(self.buckets, key).sortBy(key).format("parquet")
         .option("path", f"{self.root}/{label}").saveAsTable(name))
        self.names.append(name)
        return self.spark.table(name)

    def drop(self) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        remove_path(self.spark, self.root)


def _undirected(edges: DataFrame) -> DataFrame:
    """Each undirected edge once as (hi, lo), no self-loops."""
    return edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).filter(
        F.col("hi") != F.col("lo")).distinct()


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u."""
    d = _both_ways(e)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = d.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("src"), F.col("m").alias("dst"))
    return _undirected(out)


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    d = _both_ways(e).filter(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    out = d.join(m, "u").select(F.col("v").alias("src"), F.col("m").alias("dst")).unionByName(
        m.select(F.col("u").alias("src"), F.col("m").alias("dst")))
    return _undirected(out)


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge hangs off a root: each hi has one lo and no lo is a hi."""
    multi = e.groupBy("hi").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(1).count()
    if multi:
        return False
    his = e.select(F.col("hi").alias("lo")).distinct()
    return e.select("lo").distinct().join(his, "lo", "left_semi").limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, component_id`` (smallest node of its component) for every node on an edge.

    ``edges`` has long columns ``src`` and ``dst``; direction is ignored.
    """
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    e = _undirected(edges).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    parent = e.select(F.col("hi").alias("node"), F.col("lo").alias("component_id"))
    return nodes.join(parent, "node", "left").select(
        "node", F.coalesce("component_id", "node").alias("component_id"))


def _settled_first(nodes: DataFrame, links: DataFrame, damping: float) -> tuple[DataFrame, DataFrame, list[DataFrame], float]:
    """Take the nodes that no cycle leads to out of the graph, in order, with their final values.

    A node without incoming links keeps its ``y``; what it passes on is added to
    its targets once, and these may then have no incoming links left. Returns
    the other nodes and their links, and the settled nodes and the sum of their
    values. It ends when a round settles less than a tenth of what is left.
    """
    settled, total = [], 0.0
    while True:
        fed = links.select(F.col("dst").alias("node"), F.lit(True).alias("_fed")).distinct()
        marked = nodes.join(fed, "node", "left").checkpoint()
        n, n_fed, y = marked.agg(F.count(F.lit(1)), F.count("_fed"), F.sum(F.when(F.col("_fed").isNull(), F.col("y")))).first()
        if (n - n_fed) * 10 < n or n == 0:
            return marked.drop("_fed"), links, settled, total
        first, rest = marked.filter("_fed is null").drop("_fed"), marked.filter("_fed").drop("_fed")
        passed = links.join(first, F.col("src") == F.col("node")).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("y") * F.col("_p")).alias("_in"))
        nodes = rest.join(passed, "node", "left").select("node", (F.col("y") + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("y"))
        links = links.join(first.select(F.col("node").alias("src")), "src", "left_anti").checkpoint()
        settled.append(first)
        total += y


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, block: int = 10,
             max_iter: int = 5000) -> DataFrame:
    """Weighted PageRank ``node, rank`` over ``src, dst, weight`` (positive weights).

    The fixed point of rank = ((1 - d) + d * D) / N + d * P^T rank, with D the
    rank on nodes without out-edges, is rank = y / sum(y) where y solves
    y = 1 + d * P^T y: the term shared by all nodes only scales the solution.
    Nodes that no cycle leads to have their final y after one pass, so only the
    others are iterated. Iterating y needs no global total per step, so
    ``block`` iterations run as one Spark job; after each block the normalised
    ranks of the last two iterations are compared and iteration stops once
    their summed absolute difference is below ``tol``. Each block's result is
    checkpointed, which cuts the lineage and bounds recomputation after a lost
    executor.
    """
    spark = edges.sparkSession
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_W"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_W")).alias("_p")).checkpoint()
    nodes = norm.select(F.col("src").alias("node")).unionByName(norm.select(F.col("dst").alias("node"))).distinct()
    nodes, norm, settled, fixed = _settled_first(nodes.withColumn("y", F.lit(1.0)), norm, damping)
    y = nodes
    if n_links := norm.count():
        # The edges (by source) and the nodes are written once as tables bucketed
        # on the same key, so every step's joins read them co-partitioned and only
        # the summed contributions are shuffled, never the edge table itself.
        parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + n_links // LINKS_PER_BUCKET)
        scratch = _BucketedScratch(spark, parts)
        try:
            y = _iterated(scratch.table(nodes.withColumnRenamed("y", "base"), "node", "nodes"), scratch.table(norm, "src", "edges"),
                          fixed, damping, tol, block, max_iter)
        finally:
            # The result is a checkpoint, so it no longer reads the scratch tables.
            scratch.drop()
    total = fixed + (y.agg(F.sum("y")).first()[0] or 0.0)
    for s in settled:
        y = y.unionByName(s)
    return y.select("node", (F.col("y") / F.lit(total)).alias("rank"))


def _iterated(nodes: DataFrame, norm: DataFrame, fixed: float, damping: float, tol: float, block: int, max_iter: int) -> DataFrame:
    """The solution of y = base + d * P^T y; ``fixed`` is the sum of y over all nodes outside ``nodes``."""
    def step(y: DataFrame) -> DataFrame:
        contrib = y.join(norm, y["node"] == norm["src"]).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("y") * F.col("_p")).alias("_in"))
        return nodes.join(contrib, "node", "left").select(
            "node", (F.col("base") + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("y"))

    y = nodes.select("node", F.col("base").alias("y")).checkpoint()
    done = 0
    while done < max_iter:
        prev = y
        for _ in range(block - 1):
            prev = step(prev)
        # The second-to-last iterate is kept so the checkpoint of the last
        # and the convergence check both reuse it.
        prev = prev.persist(StorageLevel.MEMORY_AND_DISK)
        last = step(prev).checkpoint()
        pair = last.join(prev.select("node", F.col("y").alias("_prev")), "node")
        totals = pair.agg(F.sum("y").alias("t_last"), F.sum("_prev").alias("t_prev")).first()
        t_last, t_prev = totals["t_last"] + fixed, totals["t_prev"] + fixed
        delta = pair.agg(F.sum(F.abs(F.col("y") / F.lit(t_last) - F.col("_prev") / F.lit(t_prev)))).first()[0]
        delta += abs(fixed / t_last - fixed / t_prev)
        prev.unpersist()
        y = last
        done += block
        if delta < tol:
            return y
    raise RuntimeError(f"PageRank did not converge within {max_iter} steps")
