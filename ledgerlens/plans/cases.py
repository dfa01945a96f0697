"""Cases for investigators: the flagged transactions of one customer in one spell of activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import usd_exact
from ledgerlens.functions.time import US_PER_DAY, epoch_us, utc_date
from ledgerlens.operators.rates import with_daily_rate


def case_transactions(flags: DataFrame, accounts: DataFrame, quiet_us: int = 7 * US_PER_DAY) -> DataFrame:
    """Each flagged transaction with its customer, case number and the patterns that flag it.

    ``flags`` has a row per pattern and transaction. A case ends when the customer has no flagged transaction
    for more than ``quiet_us`` (a day or longer), so it never ends within a day: days are put in
    order, not transactions, and no customer is too busy for one task.
    """
    txns = flags.groupBy("txn_id").agg(F.sort_array(F.collect_set("pattern")).alias("patterns"), *(
        F.first(c).alias(c) for c in ("account_id", "ts", "amount", "currency")))
    owned = txns.join(accounts.select("account_id", "customer_id").dropDuplicates(["account_id"]), "account_id").withColumn("day", utc_date("ts"))
    days = owned.groupBy("customer_id", "day").agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    in_order = Window.partitionBy("customer_id").orderBy("day")
    begins = F.coalesce(epoch_us("start") - epoch_us(F.lag("end").over(in_order)) > quiet_us, F.lit(True))
    numbered = days.withColumn("begins", begins.cast("int")).select(
        F.col("customer_id").alias("_customer"), F.col("day").alias("_day"), F.sum("begins").over(in_order).cast("int").alias("case_no"))
    return owned.join(numbered, F.col("customer_id").eqNullSafe(F.col("_customer")) & (F.col("day") == F.col("_day"))).select(
        "customer_id", "case_no", "txn_id", "account_id", "ts", "amount", "currency", "patterns")


def investigation_cases(members: DataFrame, disputes: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """One row per case of ``case_transactions``: its time span, size, patterns, value and dispute state.

    A case is confirmed when a dispute on one of its transactions was found to be fraud, disputed when there
    is any other dispute, else new.
    """
    claims = disputes.groupBy("txn_id").agg(F.max(F.when(F.col("outcome") == "fraud_confirmed", 2).otherwise(1)).alias("claim"))
    priced = with_daily_rate(members.join(claims, "txn_id", "left"), daily_rates, "currency", utc_date("ts"), "rate")
    claim = F.max("claim")
    return priced.groupBy("customer_id", "case_no").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_txns"),
        F.countDistinct("account_id").alias("n_accounts"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("patterns")))).alias("patterns"),
        F.coalesce(F.sum(usd_exact("amount", "rate")).cast("double"), F.lit(0.0)).alias("flagged_usd"),
        F.when(claim == 2, "confirmed").when(claim == 1, "disputed").otherwise("new").alias("state"))
