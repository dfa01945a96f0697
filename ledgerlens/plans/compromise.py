"""Where card data was probably stolen: merchants that later fraud victims have in common."""

from __future__ import annotations

from math import exp, lgamma

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import broadcast_if_small


def chance_of_at_least(victims_drawn: int, drawn: int, victims: int, accounts: int) -> float:
    """The chance that ``drawn`` of ``accounts``, of which ``victims`` are victims, include ``victims_drawn`` or more."""
    def term(k: int) -> float:
        def choose(n: int, r: int) -> float:
            return lgamma(n + 1) - lgamma(r + 1) - lgamma(n - r + 1)

        return exp(choose(victims, k) + choose(accounts - victims, drawn - k) - choose(accounts, drawn))

    def total(k: int, step: int) -> float:
        """Terms from ``k`` outwards, away from the mean, until they no longer matter."""
        part = out = term(k) if least <= k <= most else 0.0
        while part > out * 1e-17 and least <= k + step <= most:
            if step > 0:
                part *= (victims - k) * (drawn - k) / ((k + 1) * (accounts - victims - drawn + k + 1))
            else:
                part *= k * (accounts - victims - drawn + k) / ((victims - k + 1) * (drawn - k + 1))
            k += step
            out += part
        return out

    least, most = max(0, drawn - (accounts - victims)), min(drawn, victims)
    if victims_drawn <= least:
        return 1.0
    if victims_drawn * accounts > drawn * victims:
        return min(1.0, total(victims_drawn, 1))
    return max(0.0, 1 - total(victims_drawn - 1, -1))


def common_point_of_purchase(txns: DataFrame, disputes: DataFrame, min_victims: int = 2, min_percent: int = 1, largest: int = 3) -> DataFrame:
    """Sets of up to ``largest`` merchants that unusually many cards with later confirmed fraud had all paid.

    A victim's merchants are those it paid before its first confirmed fraud.
    A set is reported if ``min_victims`` victims and ``min_percent`` percent of
    them have it. Larger sets grow only out of reported ones: two sets of an
    account that overlap in all but one merchant each are joined, so rare
    combinations are never counted.
    """
    cards = txns.filter("txn_type = 'card_purchase'").select("txn_id", "account_id", "ts", "status", "merchant_id")
    frauds = disputes.filter("outcome = 'fraud_confirmed'").select("txn_id").distinct()
    first = cards.join(frauds, "txn_id", "left_semi").groupBy("account_id").agg(F.min("ts").alias("fraud_ts"))
    paid = cards.filter("status = 'posted' and merchant_id is not null").join(first, "account_id", "left").filter(
        "fraud_ts is null or ts < fraud_ts")
    held = paid.select("account_id", F.col("fraud_ts").isNotNull().alias("victim"), F.array("merchant_id").alias("merchants")).distinct().checkpoint()
    size = held.select("account_id", "victim").distinct().agg(F.count(F.lit(1)).alias("n"), F.count_if("victim").alias("v")).first()

    @F.pandas_udf("double")
    def p_value(n_victims: pd.Series, n_accounts: pd.Series) -> pd.Series:
        return pd.Series([chance_of_at_least(int(k), int(n), size["v"], size["n"]) for k, n in zip(n_victims, n_accounts, strict=True)], dtype=float)

    found = None
    for length in range(1, largest + 1):
        if length > 1:
            x, y = held.alias("x"), held.alias("y")
            overlap = F.slice("x.merchants", 2, length - 2) == F.slice("y.merchants", 1, length - 2)
            grown = x.join(y, (F.col("x.account_id") == F.col("y.account_id")) & overlap
                           & (F.element_at("x.merchants", 1) < F.element_at("y.merchants", -1)))
            held = grown.select("x.account_id", "x.victim", F.array_append("x.merchants", F.element_at("y.merchants", -1)).alias("merchants"))
        counts = held.groupBy("merchants").agg(F.count(F.lit(1)).alias("n_accounts"), F.count_if("victim").alias("n_victims"))
        common = counts.filter((F.col("n_victims") >= min_victims) & (F.col("n_victims") * 100 >= min_percent * size["v"])).checkpoint()
        held = held.join(broadcast_if_small(common.select("merchants")), "merchants", "left_semi")
        found = common if found is None else found.unionByName(common)
    lift = F.col("n_victims") / F.col("n_accounts") / F.lit(size["v"] / max(size["n"], 1))
    return found.select(F.col("merchants").alias("merchant_ids"), "n_accounts", "n_victims", lift.alias("lift"),
                        p_value("n_victims", "n_accounts").alias("p_value"))
