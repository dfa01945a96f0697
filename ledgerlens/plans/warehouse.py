"""The reporting database: dimension tables and one fact row per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import is_debit, usd_exact
from ledgerlens.functions.time import utc_date
from ledgerlens.operators.rates import with_daily_rate
from ledgerlens.operators.sizing import broadcast_if_small

# Fact columns and the dimension columns they point to.
KEYS = {
    "customers": {"customer_id": "customer_id", "customer_version": "version"},
    "accounts": {"account_id": "account_id"},
    "branches": {"branch_id": "branch_id"},
    "merchants": {"merchant_id": "merchant_id"},
    "days": {"txn_date": "day"},
}


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-null ``key``; where rows differ, always the same one."""
    others = [c for c in df.columns if c != key]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*others)).alias("row")).select(key, "row.*")


def calendar_days(facts: DataFrame) -> DataFrame:
    """Every day from the first fact to the last."""
    ends = facts.agg(F.min("txn_date").alias("first"), F.max("txn_date").alias("last")).filter("first is not null")
    return ends.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"), F.month("day").alias("month"),
        F.weekofyear("day").alias("iso_week"), (F.weekday("day") + 1).alias("iso_weekday"))


def transaction_facts(txns: DataFrame, versions: DataFrame, accounts: DataFrame, branches: DataFrame, merchants: DataFrame,
                      daily_rates: DataFrame) -> DataFrame:
    """Every clean transaction with its signed US-dollar value and the customer version that was valid at its time.

    Customers have few versions, so each account carries those of its customer as
    an array. Transactions then meet accounts in a single join on their own key, which
    adaptive execution splits for busy accounts, and pick the version without a range join.
    """
    history = versions.groupBy("customer_id").agg(F.collect_list(F.struct("valid_from", "valid_to", "version", "segment")).alias("history"))
    known = broadcast_if_small(branches.select(F.col("branch_id").alias("known_branch")))
    owners = accounts.select("account_id", F.col("customer_id").alias("owner"), F.col("branch_id").alias("at_branch"))
    owners = owners.join(history, F.col("owner") == F.col("customer_id"), "left").join(known, F.col("at_branch") == F.col("known_branch"), "left")
    owners = owners.select("account_id", "customer_id", F.col("known_branch").alias("branch_id"), "history")
    sellers = broadcast_if_small(merchants.select(F.col("merchant_id").alias("known_merchant")))
    moved = txns.select("txn_id", "account_id", "ts", "txn_type", "status", "amount", "currency", "merchant_id").join(owners, "account_id", "left")
    moved = moved.join(sellers, F.col("merchant_id") == F.col("known_merchant"), "left").withColumn("txn_date", utc_date("ts"))
    valid = F.filter("history", lambda v: (v["valid_from"] <= F.col("ts")) & (v["valid_to"].isNull() | (v["valid_to"] > F.col("ts"))))
    priced = with_daily_rate(moved, daily_rates, "currency", "txn_date", "rate").withColumn("then", F.try_element_at(valid, F.lit(1)))
    usd = usd_exact("amount", "rate")
    return priced.select(
        "txn_id", "txn_date", "account_id", "customer_id", F.col("then.version").alias("customer_version"), F.col("then.segment").alias("segment"),
        "branch_id", F.col("known_merchant").alias("merchant_id"), "txn_type", "status",
        F.when(is_debit(), -usd).otherwise(usd).cast("double").alias("signed_usd"))


def missing_keys(facts: DataFrame, dimensions: dict[str, DataFrame]) -> dict[str, int]:
    """Number of distinct fact keys that a dimension lacks, for each dimension that lacks any."""
    missing = {}
    for name, columns in KEYS.items():
        used = facts.select(*(F.col(c).alias(k) for c, k in columns.items())).dropna().distinct()
        if n := used.join(dimensions[name], list(columns.values()), "left_anti").count():
            missing[name] = n
    return missing
