"""Operators checked against brute-force Python on small hand-built rows.

The rows include a hot key holding most of the data, rows at the same
instant, rows exactly on bucket and window edges, null keys and repeated
rows, which are the cases the bucketed plans have to get right.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.functions.time import US_PER_DAY
from ledgerlens.operators.dedup import latest_per_key
from ledgerlens.operators import graph
from ledgerlens.operators.graph import connected_components, pagerank
from ledgerlens.operators.ranking import global_cumsum, global_positions
from ledgerlens.operators.sizing import broadcast_if_small

HOUR = 3_600_000_000


def _events():
    """(key, us, id, value): key 1 is hot, key None has nulls, several ties."""
    rows = []
    rid = 0
    for i in range(120):
        rid += 1
        rows.append((1, (i * 7919) % (5 * US_PER_DAY), rid, float(i % 13)))
    for us in (0, US_PER_DAY - 1, US_PER_DAY, US_PER_DAY, 2 * US_PER_DAY - HOUR, 3 * US_PER_DAY + 5):
        rid += 1
        rows.append((2, us, rid, 2.5))
    for us in (10, 10, 20):
        rid += 1
        rows.append((None, us, rid, 1.0))
    rid += 1
    rows.append((3, 4 * US_PER_DAY, rid, -4.0))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k long, us long, id long, v double")


def test_global_positions_and_cumsum(spark):
    rows = [(i % 5, i, float(i % 7)) for i in range(200)] + [(None, 1000, 2.0)]
    df = spark.createDataFrame(rows, "g long, id long, v double")
    order = [F.col("g").asc_nulls_first(), F.col("id")]
    pos = {r.id: r.pos for r in global_positions(df, order, partitions=6).collect()}
    cum = {r.id: r.c for r in global_cumsum(df, order, "v", "c", partitions=6).collect()}
    ranked = sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1]))
    running = 0.0
    for i, r in enumerate(ranked, start=1):
        running += r[2]
        assert pos[r[1]] == i
        assert abs(cum[r[1]] - running) < 1e-9


def test_latest_per_key_keeps_one_row(spark):
    rows = [(1, 3, "x"), (1, 5, "y"), (1, 5, "y"), (2, 1, "z"), (None, 4, "n"), (None, 9, "m")]
    df = spark.createDataFrame(rows, "k long, ver long, val string")
    got = sorted(((r.k, r.ver, r.val) for r in latest_per_key(df, ["k"], [F.col("ver").desc()]).collect()),
                 key=lambda r: (r[0] is None, r[0] or 0))
    assert got == [(1, 5, "y"), (2, 1, "z"), (None, 9, "m")]


def test_broadcast_if_small_keeps_rows(spark):
    df = spark.range(50)
    assert broadcast_if_small(df, max_rows=100).count() == 50
    assert broadcast_if_small(df, max_rows=10).count() == 50


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    # A long chain (many rounds), a star with a hot centre, a cycle, self-loops and repeats.
    edges = [(i, i + 1) for i in range(100, 140)]
    edges += [(500, j) for j in range(501, 560)]
    edges += [(7, 8), (8, 9), (9, 7), (7, 7), (7, 8), (900, 900)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component_id for r in connected_components(df).collect()}
    assert got == _components_brute(edges)


def test_pagerank_matches_power_iteration(spark):
    rows = [(i, (i * 7 + 3) % 30, float(1 + i % 4)) for i in range(25)] + [(2, 40, 1.0), (2, 40, 3.0)]
    df = spark.createDataFrame(rows, "src long, dst long, weight double")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    nodes = sorted({a for a, _, _ in rows} | {b for _, b, _ in rows})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in rows:
        w[ix[a], ix[b]] += x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.ones(n) / n
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (p.T @ r + r[out == 0].sum() / n)
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - r[ix[v]]) for v in nodes) < 1e-8
    # The bucketed scratch tables of the computation are gone afterwards.
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("ledgerlens_")]


def test_pagerank_iterates_only_what_cycles_lead_to(spark, monkeypatch):
    # A chain of 40 nodes ends in a cycle of 3.
    rows = [(i, i + 1, 1.0) for i in range(40)] + [(40, 41, 1.0), (41, 42, 1.0), (42, 40, 1.0)]
    rows += [(100 + i, 40 + i % 3, 1.0) for i in range(30)]
    seen, iterated = [], graph._iterated
    monkeypatch.setattr(graph, "_iterated", lambda nodes, *rest: seen.append(nodes.count()) or iterated(nodes, *rest))
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(rows, "src long, dst long, weight double")).collect()}
    assert len(got) == 73 and abs(sum(got.values()) - 1) < 1e-9 and seen[0] < 73
    assert pagerank(spark.createDataFrame(rows[:20], "src long, dst long, weight double")).count() == 21
    assert pagerank(spark.createDataFrame([], "src long, dst long, weight double")).count() == 0


def test_payee_sketches_are_made_one_after_another(spark, capsys):
    from ledgerlens.plans.approx import approx_distinct_counterparties

    rows = [(a, "posted", "transfer_out", None, f"payee {k % (a + 1)}") for a in range(4) for k in range(12)]
    txns = spark.createDataFrame(rows, "account_id long, status string, txn_type string, counterparty_account_id long, counterparty_name string")
    txns = txns.withColumn("merchant_id", F.lit(None).cast("long"))
    found = approx_distinct_counterparties(txns)
    assert sorted(map(tuple, found.collect())) == [(a, 12, a + 1) for a in range(4)]
    found.explain()
    plan = [line for line in capsys.readouterr().out.splitlines() if "approx_count_distinct" in line]
    assert plan and all("SortAggregate" in line for line in plan)
