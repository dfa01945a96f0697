"""Daily summaries that merge into any longer period without reading transactions again.

A day keeps an exact count and two sketches of fixed size: one for distinct
accounts (HyperLogLog) and one for the distribution of amounts (KLL). Merged
sketches are as exact as one built over the whole period, so an account active
on many days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import usd_exact
from ledgerlens.functions.time import utc_date
from ledgerlens.operators.rates import with_daily_rate
from ledgerlens.plans.incremental import DATE_COL

# 2 ** 14 registers: a standard error of 0.8 % of the distinct accounts.
ACCOUNT_BITS = 14
# Ranks are off by about 0.3 % of the transactions.
AMOUNT_ITEMS = 1000
PERIODS = ("month", "quarter", "year")


def daily_summaries(clean: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """One row per UTC date: number of posted transactions, and sketches of their accounts and US-dollar amounts."""
    posted = clean.filter("status = 'posted'").select("account_id", "amount", "currency", utc_date("ts").alias(DATE_COL))
    priced = with_daily_rate(posted, daily_rates, "currency", DATE_COL, "rate").withColumn("usd", usd_exact("amount", "rate").cast("double"))
    return priced.filter("usd is not null").groupBy(DATE_COL).agg(
        F.count(F.lit(1)).alias("n_txns"), F.hll_sketch_agg("account_id", ACCOUNT_BITS).alias("accounts"),
        F.kll_sketch_agg_double("usd", AMOUNT_ITEMS).alias("amounts"))


def period_kpis(summaries: DataFrame) -> DataFrame:
    """Transactions, distinct accounts and typical amounts per month, quarter and year, from daily summaries alone."""
    period = F.explode(F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc(DATE_COL, p).alias("period_start")) for p in PERIODS]))
    days = summaries.select(period.alias("period"), DATE_COL, "n_txns", "accounts", "amounts")
    # A period has at most 366 days, and so many sketches.
    merged = days.groupBy("period").agg(
        F.sum("n_txns").alias("n_txns"), F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("approx_accounts"),
        F.sort_array(F.collect_list(F.struct(DATE_COL, "amounts"))).alias("days"))
    amounts = F.aggregate(F.slice("days", 2, 366), F.col("days")[0]["amounts"], lambda all_, day: F.kll_sketch_merge_double(all_, day["amounts"]))
    return merged.withColumn("amounts", amounts).select(
        "period.*", "n_txns", "approx_accounts", F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)).alias("p50_usd"),
        F.kll_sketch_get_quantile_double("amounts", F.lit(0.99)).alias("p99_usd"))
