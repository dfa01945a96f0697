"""Accounts that are unusual in several measures at once, scored by an isolation forest."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import is_credit, is_debit, usd_exact
from ledgerlens.functions.time import utc_date
from ledgerlens.operators.rates import with_daily_rate

MEASURES = ("n_txns", "debit_usd", "credit_usd", "n_merchants", "n_countries")
TREES = 1000
DRAWN = 256


def mean_depth(k: np.ndarray) -> np.ndarray:
    """Mean depth at which a random tree isolates one of ``k`` rows."""
    k = np.asarray(k)
    harmonic = np.concatenate([[0.0], np.cumsum(1 / np.arange(1, max(int(k.max()), 1) + 1))])
    return np.where(k > 1, 2 * harmonic[np.maximum(k - 1, 0)] - 2 * (k - 1) / np.maximum(k, 1), 0.0)


class Forest(NamedTuple):
    """Random trees as arrays of ``trees x nodes``; the children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    ``measure`` is -1 at a leaf, where ``depth`` counts the steps to it and those its rows would still need.
    """

    measure: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    drawn: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """2^(-mean depth / expected depth) of each row: towards 1 for rows that few splits isolate."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for measure, split, depth in zip(self.measure, self.split, self.depth, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while (inner := (at := measure[node]) >= 0).any():
                node = np.where(inner, 2 * node + 1 + (x[rows, at] >= split[node]), node)
            total += depth[node]
        return 2 ** (-total / len(self.measure) / mean_depth(np.array([self.drawn]))[0])


def grow_forest(x: np.ndarray, trees: int = TREES, drawn: int = DRAWN, seed: int = 0) -> Forest:
    """Trees over ``drawn`` random rows each (all if fewer), grown level by level, all trees at once.

    A node whose rows still differ is split at a random measure among those that vary, at a
    random value in its range, down to a depth of log2 of the drawn rows.
    """
    r = np.random.default_rng(seed)
    drawn = min(drawn, len(x))
    height = int(np.ceil(np.log2(drawn)))
    nodes = 2 ** (height + 1) - 1
    rows = np.concatenate([x[r.choice(len(x), drawn, replace=False)] for _ in range(trees)])
    node = np.repeat(np.arange(trees) * nodes, drawn)
    measure, split, depth = np.full(trees * nodes, -1), np.zeros(trees * nodes), np.zeros(trees * nodes)
    for level in range(height + 1):
        order = np.argsort(node, kind="stable")
        rows, node = rows[order], node[order]
        groups, first, size = np.unique(node, return_index=True, return_counts=True)
        low, high = np.minimum.reduceat(rows, first), np.maximum.reduceat(rows, first)
        varying = (high > low) & (level < height)
        chosen = np.where(varying, r.random(low.shape), -1.0).argmax(axis=1)
        inner, at = varying.any(axis=1), np.arange(len(groups))
        depth[groups] = level + mean_depth(size)
        measure[groups[inner]] = chosen[inner]
        split[groups] = low[at, chosen] + (1 - r.random(len(groups))) * (high - low)[at, chosen]
        going = np.repeat(inner, size)
        rows, node = rows[going], node[going]
        if not len(rows):
            break
        tree = node // nodes * nodes
        node = tree + 2 * (node - tree) + 1 + (rows[np.arange(len(rows)), measure[node]] >= split[node])
    return Forest(*(a.reshape(trees, nodes) for a in (measure, split, depth)), drawn)


def account_measures(txns: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Posted transactions, money out and in, merchants and countries of every account that has any."""
    posted = txns.filter(F.col("status") == "posted").select(
        "account_id", "ts", "txn_type", "amount", "currency", "merchant_id", "country_code")
    usd = usd_exact("amount", "rate")
    # One row per merchant and country of an account first: a busy account is then added up in many tasks.
    parts = with_daily_rate(posted, daily_rates, "currency", utc_date("ts"), "rate").groupBy(
        "account_id", "merchant_id", "country_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(is_debit(), usd)).alias("debit"), F.sum(F.when(is_credit(), usd)).alias("credit"))
    return parts.groupBy("account_id").agg(
        F.sum("n").alias("n_txns"), *(F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(f"{c}_usd") for c in ("debit", "credit")),
        F.size(F.collect_set("merchant_id")).cast("long").alias("n_merchants"),
        F.size(F.collect_set("country_code")).cast("long").alias("n_countries"))


def unusual_accounts(measures: DataFrame, trees: int = TREES, drawn: int = DRAWN, seed: int = 0) -> DataFrame:
    """``measures`` (one row per account) with an isolation-forest ``score`` over ``ln(1 + value)`` of each.

    The trees are grown from at most about ``trees * drawn`` accounts, picked by a hash of
    their id, so the sample does not grow with the bank and is the same on every run. Every
    account is then scored in parallel. The score is null when there is only one account.
    """
    measures = measures.select("account_id", *MEASURES).checkpoint()
    n = measures.count()
    share = F.pmod(F.xxhash64("account_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    values = [F.log1p(F.col(c).cast("double")).alias(c) for c in MEASURES]
    sample = measures.filter(share < trees * drawn / max(n, 1)).select("account_id", *values).toPandas().sort_values("account_id")
    if n < 2:
        return measures.withColumn("score", F.lit(None).cast("double"))
    forest = grow_forest(sample[list(MEASURES)].to_numpy(), trees, drawn, seed)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(score=forest.score(np.log1p(b[list(MEASURES)].to_numpy(dtype=float))))

    return measures.mapInPandas(scored, ", ".join(f"{c} {t}" for c, t in measures.dtypes) + ", score double")
