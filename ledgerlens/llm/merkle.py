"""Merkle manifest of a table: one root for all rows, and a short proof for each of them.

A row's leaf is the SHA-256 of its values. Leaves are hashed in runs of
``fanout``, level by level, to one subroot for each group (say, a language),
and the subroots likewise to one root. A row's proof holds the hashes beside
its path, so a received copy can be checked row by row against the root alone.

Leaves are cut into aligned blocks and each block is hashed on its own. The
blocks then exchange roots as in a butterfly network: in each round every
block meets the ``fanout`` - 1 others whose subtrees join its own one, and all
of them hash the common ancestor. Each block thus ends with the root and its
own upper proof, and nothing has to be sent down the tree again. No step
gathers more than one block or ``fanout`` hashes, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.shared import stored
from ledgerlens.operators.sizing import broadcast_if_small

BLOCK_LEAVES = 4096
PROOF = "array<struct<left:string,right:string>>"


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 over ``values``, each as its length in bytes, a colon and its text, or ``-`` if null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_text(proof: Column) -> Column:
    """All hashes of a proof in one text, lowest level first, each level from left to right."""
    return F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _parents(nodes: list[str], fanout: int) -> list[str]:
    return [sha256("".join(nodes[i:i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]


def _height(leaves: int, fanout: int, most: int) -> int:
    """Levels from the leaves to a single node, ``most`` at the most."""
    height = 0
    while height < most and fanout ** height < leaves:
        height += 1
    return height


def _blocks(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``tree, block, size, rows``: each tree's leaves in order, ``fanout ** levels`` to a block.

    Leaves are numbered within ranges, and the ranges shifted by the leaves
    before them in their tree, so a large tree is never sorted in one task.
    """
    n = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(leaves.repartitionByRange(n, "tree", "at", "leaf").withColumn("range", F.spark_partition_id()), "leaves")
    runs = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select("tree", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                         F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy("at", "leaf")) - 1
    placed = ranged.withColumn("place", within).join(shifts, ["tree", "range"]).withColumn("place", F.col("place") + F.col("before"))
    rows = F.sort_array(F.collect_list(F.struct("place", "at", "leaf", "kept")))
    block = F.floor(F.col("place") / F.lit(fanout ** levels)).alias("block")
    return stored(placed.groupBy("tree", "size", block).agg(rows.alias("rows")), "blocks")


def _met(state: DataFrame, fanout: int, width: int) -> DataFrame:
    """One exchange round: subtrees of ``width`` blocks join in runs of ``fanout``.

    A block stands at some place within its subtree and meets the blocks at
    the same place in the subtrees beside it. The last subtree may have fewer
    blocks; these stand in for the missing places too.
    """
    complete = F.col("blocks") <= width
    subtree = F.floor(F.col("block") / F.lit(width))
    place = F.col("block") % width
    held = F.least(F.lit(width), F.col("blocks") - subtree * width)
    places = F.when(complete, F.array(place)).otherwise(F.sequence(place, F.lit(width - 1).cast("long"), held))
    sent = state.select("tree", "block", "blocks", "node", "proof", subtree.alias("subtree"), place.alias("own"),
                        F.explode(places).alias("place"))
    home = F.col("place") == F.col("own")
    member = F.struct("subtree", "node", home.alias("home"), "block", "blocks", F.when(home, F.col("proof")).alias("proof"))
    groups = sent.groupBy("tree", "place", F.floor(F.col("subtree") / F.lit(fanout)).alias("above")).agg(
        F.sort_array(F.collect_list(member)).alias("members"))
    each = groups.select("tree", "members", F.explode(F.filter("members", lambda m: m["home"])).alias("m"))

    def nodes(keep) -> Column:
        return F.array_join(F.transform(F.filter("members", keep), lambda m: m["node"]), "")

    beside = F.struct(nodes(lambda m: m["subtree"] < F.col("m.subtree")).alias("left"),
                      nodes(lambda m: m["subtree"] > F.col("m.subtree")).alias("right"))
    return each.select("tree", "m.block", "m.blocks",
                       F.when(complete_member := F.col("m.blocks") <= width, F.col("m.node"))
                       .otherwise(F.sha2(nodes(lambda m: F.lit(True)), 256)).alias("node"),
                       F.when(complete_member, F.col("m.proof"))
                       .otherwise(F.array_append("m.proof", beside)).alias("proof"))


def _proofs(leaves: DataFrame, fanout: int, block_leaves: int) -> tuple[DataFrame, DataFrame]:
    """Each leaf's proof and each tree's root.

    From leaves ``tree, at, leaf, kept`` to rows of the same columns with
    ``root`` and ``proof``, and to rows of ``tree, root``.
    """
    levels = _height(block_leaves, fanout, 64)
    blocks = _blocks(leaves, fanout, levels)

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for size, nodes in zip(b.column("size").to_pylist(), b.column("leaves").to_pylist(), strict=True):
                for _ in range(_height(size, fanout, levels)):
                    nodes = _parents(nodes, fanout)
                found.append(nodes[0])
            yield pa.RecordBatch.from_arrays([b.column("tree"), b.column("block"), b.column("size"), pa.array(found, pa.string())],
                                             names=["tree", "block", "size", "node"])

    state = blocks.select("tree", "block", "size", F.col("rows.leaf").alias("leaves")).mapInArrow(
        roots, "tree string, block long, size long, node string").select(
        "tree", "block", F.ceil(F.col("size") / F.lit(fanout ** levels)).alias("blocks"), "node", F.array().cast(PROOF).alias("proof"))
    most = -(-(blocks.agg(F.max("size")).first()[0] or 0) // fanout ** levels)
    for k in range(_height(most, fanout, 64)):
        state = _met(state, fanout, fanout ** k)
    state = stored(state.select("tree", "block", "node", "proof"), "upper-proofs")

    kinds = {f.name: f.dataType for f in blocks.schema["rows"].dataType.elementType}
    schema = T.StructType([T.StructField("tree", T.StringType()), *[T.StructField(c, kinds[c]) for c in ("at", "leaf", "kept")],
                           T.StructField("root", T.StringType()), T.StructField("proof", T.ArrayType(T.StructType(
                               [T.StructField("left", T.StringType()), T.StructField("right", T.StringType())])))])

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                rows, upper = b.column("rows")[i].values, b.column("proof")[i].as_py()
                at, leaf, kept = (rows.field(c) for c in ("at", "leaf", "kept"))
                n, nodes, sides = len(rows), leaf.to_pylist(), []
                for level in range(_height(b.column("size")[i].as_py(), fanout, levels)):
                    own = []
                    for j in range(len(nodes)):
                        first = j - j % fanout
                        own.append(("".join(nodes[first:j]), "".join(nodes[j + 1:first + fanout])))
                    sides.append((fanout ** level, own))
                    nodes = _parents(nodes, fanout)
                sides += [(n, [(x["left"], x["right"])]) for x in upper]
                beside = [own[j // width] for j in range(n) for width, own in sides]
                proof = pa.ListArray.from_arrays(
                    pa.array(range(0, n * len(sides) + 1, len(sides)) if sides else [0] * (n + 1), pa.int32()),
                    pa.StructArray.from_arrays([pa.array([x[k] for x in beside], pa.string()) for k in (0, 1)], names=["left", "right"]))
                same = [pa.array([b.column(c)[i].as_py()] * n, pa.string()) for c in ("tree", "node")]
                yield pa.RecordBatch.from_arrays([same[0], at, leaf, kept, same[1], proof],
                                                 names=["tree", "at", "leaf", "kept", "root", "proof"])

    return (blocks.join(state, ["tree", "block"]).mapInArrow(opened, schema),
            state.filter("block = 0").select("tree", F.col("node").alias("root")))


def manifest(rows: DataFrame, columns: Sequence[str], group: str, order: str, keep: Mapping[str, Column] | None = None,
             fanout: int = 2, block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """One row per input row: ``order``, ``leaf``, ``subroot``, ``root``, ``proof`` and the ``keep`` columns.

    ``columns`` are hashed into the leaf. Within a ``group`` leaves ascend by
    ``order``, and groups ascend by their UTF-8 bytes, null first in both.
    Rows with equal ``order`` are placed by their leaf; repeated rows each
    have a leaf and a proof of their own. A last run of fewer than ``fanout``
    nodes, even of one, is hashed like the others. ``folded(leaf, proof)``
    gives the root again. Other columns of ``rows`` play no part. An empty
    table gives no rows.
    """
    kept = F.struct(F.lit(0).alias("none"), *[c.alias(f"kept_{name}") for name, c in (keep or {}).items()])
    # A plus sign before each group keeps their order and sets null apart from an empty name.
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("at"), leaf_hash([F.col(c) for c in columns]).alias("leaf"), kept.alias("kept"))
    lower, subroots = _proofs(leaves, fanout, block_leaves)
    upper, _ = _proofs(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("at"), F.col("root").alias("leaf"),
                                       F.struct(F.lit(0).alias("none")).alias("kept")), fanout, block_leaves)
    tops = broadcast_if_small(stored(upper.select(F.col("at").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("above")), "subroots"))
    return lower.join(tops, "tree").select(
        F.col("at").alias(order), "leaf", F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("proof", "above").alias("proof"), *[F.col(f"kept.kept_{name}").alias(name) for name in keep or {}])
