"""The Merkle manifest against a plain tree over small made-up rows."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes, fanout):
    """The root, and for each leaf the hashes beside its path."""
    beside, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            first = k - k % fanout
            beside[i] += "".join(nodes[first:k] + nodes[k + 1:first + fanout])
        nodes, at = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)], [k // fanout for k in at]
    return nodes[0], beside


@pytest.mark.parametrize("fanout,block", [(2, 4), (3, 3), (2, 4096)])
def test_manifest_equals_a_plain_tree(spark, fanout, block):
    r = random.Random(fanout)
    sizes = {None: 1, "": 2, "de": 5, "en": 37, "ré": 16, "zz": 9}
    rows = [(r.randrange(40) if r.random() < 0.9 else None, g, r.choice([None, "", "x", "é" * 9, "long " * 50]), "clash")
            for g, n in sizes.items() for _ in range(n)]
    rows += rows[:3]
    df = spark.createDataFrame(rows, "id long, lang string, text string, leaf string").repartition(3)
    found = merkle.manifest(df, ["id", "lang", "text"], "lang", "id", {"lang": F.col("lang")}, fanout, block)
    got = sorted((x.lang or "", x.lang is not None, x.leaf, x.subroot, x.root, x.text, x.folded == x.root) for x in found.withColumn(
        "text", merkle.proof_text(F.col("proof"))).withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect())
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf(row[:3])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([x[1] for x in sorted(groups[g])], fanout) for g in names}
    root, upper = tree([trees[g][0] for g in names], fanout)
    want = sorted((g or "", g is not None, x[1], trees[g][0], root, own + above, True) for g, above in zip(names, upper, strict=True)
                  for x, own in zip(sorted(groups[g]), trees[g][1], strict=True))
    assert got == want


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    df = spark.createDataFrame([(i, "en", f"text {i}") for i in range(20)], "id long, lang string, text string")
    received = merkle.leaf_hash([F.col("id"), F.when(F.col("id") == 7, "other").otherwise(F.col("text"))])
    found = merkle.manifest(df, ["id", "text"], "lang", "id", {"received": received}, block_leaves=4)
    ok = found.filter(merkle.folded(F.col("received"), F.col("proof")) == F.col("root"))
    assert {x.id for x in ok.collect()} == set(range(20)) - {7}


def test_an_empty_table_has_no_proofs(spark):
    df = spark.createDataFrame([], "id long, lang string, text string")
    assert merkle.manifest(df, ["id", "text"], "lang", "id").count() == 0
