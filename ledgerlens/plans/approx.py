"""Approximate summaries and sampling for very large ledgers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import is_debit
from ledgerlens.functions.text import counterparty_key
from ledgerlens.functions.time import utc_month_start
from ledgerlens.operators.sizing import one_row



def _posted():
    return F.col("status") == "posted"


def approx_distinct_counterparties(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per account, a HyperLogLog++ estimate of distinct payees (relative error ``rsd``).

    A sketch takes 20 KB, whatever the account's volume. Accounts are sorted and
    sketched one after another, so a task never holds the sketches of all its
    accounts. A busy account sends each payee only once.
    """
    keyed = txns.filter(_posted() & is_debit()).select("account_id", counterparty_key().alias("key")).filter(
        F.col("key").isNotNull())
    payees = keyed.groupBy("account_id", "key").agg(F.count(F.lit(1)).alias("_n")).repartition("account_id")
    # Spark aggregates by sorting instead of hashing when one of the aggregates is a string.
    return payees.groupBy("account_id").agg(
        F.sum("_n").alias("exact_basis"), F.approx_count_distinct("key", rsd).alias("approx_counterparties"),
        F.min("key").alias("_first")).filter("_first is not null").drop("_first")


def approx_amount_quantiles(txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of posted amounts per type and currency.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error about 1 / ``accuracy``) and returns values that occur in the data.
    """
    posted = txns.filter(_posted())
    g = posted.groupBy("txn_type", "currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("txn_type", "currency", "n", *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                                                     for i, name in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_merchants(txns: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Merchants taking at least ``min_share`` of posted card purchases.

    Counts per merchant are combined map-side (the result has at most one row
    per merchant), so the counts are exact and the share threshold is applied
    against the exact total.
    """
    cards = txns.filter(_posted() & (F.col("txn_type") == "card_purchase") & F.col("merchant_id").isNotNull())
    per = cards.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("est_count"))
    total = cards.agg(F.count(F.lit(1)).alias("_n"))
    j = per.join(one_row(total), how="inner")
    return j.filter(F.col("est_count") >= F.lit(min_share) * F.col("_n")).select(
        "merchant_id", "est_count", (F.col("est_count") / F.col("_n")).alias("est_share"))


def audit_sample(txns: DataFrame, seed: int = 7, rate: float = 0.01, always_at: Decimal = Decimal("10000")) -> DataFrame:
    """Stratified audit sample of posted transactions with sampling weights.

    Transactions of at least ``always_at`` are always included with weight 1;
    the others are kept independently with probability ``rate`` and weight
    1 / rate. The draw is a hash of (seed, txn_id), so it does not depend on
    partitioning or retries and the same seed gives the same sample.
    """
    posted = txns.filter(_posted())
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("txn_id")), F.lit(1 << 53)).cast("double") / float(1 << 53)
    big = F.col("amount") >= F.lit(always_at)
    kept = posted.filter(big | (u < rate))
    return kept.select("txn_id", "account_id", "ts", "txn_type", utc_month_start("ts").alias("month_start"), "amount",
                       F.when(big, F.lit(1.0)).otherwise(F.lit(1.0 / rate)).alias("weight"))
