"""Following stolen money through later transfers.

Money of a confirmed fraud arrives somewhere and waits there. Whatever leaves
an account afterwards takes waiting stolen money first, oldest first, and
carries it one hop further. What one debit takes depends on all arrivals
before it, and these on debits of other accounts, so the trace is the fixed
point of one step: from all arrivals known so far, work out what every debit
takes and where that arrives. Money only moves forwards in time, so each step
settles at least the next transfer of every chain.

Within an account the step needs no loop. Put the money that arrives end to
end on a line: debits take it from the left. With A the money arrived and W
the money paid out by some point, the part of the line taken is
W + min(0, least A - W so far), a running total that splits over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import is_debit, usd_exact
from ledgerlens.functions.time import epoch_us, utc_date
from ledgerlens.operators.rates import with_daily_rate
from ledgerlens.operators.sequences import running_aggregates
from ledgerlens.sources.sinks import new_run, remove_path, shared_dir, write_table

LOT = ("account_id", "us", "txn_id", "hop", "fraud_txn_id", "cents")


def _stored(df: DataFrame, root: str, name: str) -> DataFrame:
    """``df`` written once and read back. Unlike a checkpoint, a file's size estimate doesn't multiply from step to step."""
    write_table(df, f"{root}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/{name}")


def _taken(lots: DataFrame, debits: DataFrame) -> DataFrame:
    """``lots`` in the parts that debits take, each with the debit's ``us``, ``txn_id`` and ``to_account``."""
    own = F.struct("txn_id", "hop", "fraud_txn_id").alias("at")
    arriving = lots.select("account_id", "us", own, F.col("cents").alias("gain"), F.lit(0).cast("long").alias("need"),
                           F.struct("hop", "fraud_txn_id").alias("lot"), F.lit(None).cast("struct<us:long,txn_id:long,to_account:long>").alias("debit"))
    leaving = debits.join(lots.groupBy("account_id").agg(F.min("us").alias("first_us")), "account_id").filter("us >= first_us").select(
        "account_id", "us", F.struct("txn_id", F.lit(0).alias("hop"), F.lit(0).cast("long").alias("fraud_txn_id")).alias("at"),
        F.lit(0).cast("long").alias("gain"), F.col("cents").alias("need"),
        F.lit(None).cast("struct<hop:int,fraud_txn_id:long>").alias("lot"), F.struct("us", "txn_id", "to_account").alias("debit"))
    totals = running_aggregates(arriving.unionByName(leaving), ["account_id"], "us", "at", {"arrived": ("sum", "gain"), "paid": ("sum", "need")})
    spare = running_aggregates(totals.withColumn("gap", F.col("arrived") - F.col("paid")), ["account_id"], "us", "at", {"least": ("min", "gap")})
    line = spare.withColumn("place", F.when(F.col("lot").isNotNull(), F.col("arrived")).otherwise(F.col("paid") + F.least(F.lit(0), "least")))
    # Debits that take nothing end where the one before them ended.
    ends = line.filter("place > 0").groupBy("account_id", "place").agg(
        F.min(F.when(F.col("lot").isNotNull(), F.struct("us", "at", "lot"))).alias("lot"), F.min("debit").alias("debit"))
    order = Window.partitionBy("account_id").orderBy("place")
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    parts = ends.select("account_id", (F.col("place") - F.coalesce(F.lag("place").over(order), F.lit(0))).alias("cents"),
                        F.first("lot.lot", ignorenulls=True).over(onwards).alias("lot"),
                        F.first("debit", ignorenulls=True).over(onwards).alias("debit"))
    return parts.filter("debit is not null and lot is not null")


def stolen_money_trace(txns: DataFrame, accounts: DataFrame, disputes: DataFrame, daily_rates: DataFrame, max_steps: int = 1000) -> DataFrame:
    """Per confirmed fraud, hop and account reached: stolen US dollars received, passed on and remaining.

    A debit disputed and confirmed as fraud sends its whole worth as hop 1. A
    null ``account_id`` stands for money that has left the bank.
    """
    t = txns.filter((F.col("status") == "posted") & is_debit()).select(
        "txn_id", "account_id", epoch_us("ts").alias("us"), "txn_type", "amount", "currency", "counterparty_account_id", utc_date("ts").alias("day"))
    priced = with_daily_rate(t, daily_rates, "currency", "day", "rate")
    cents = (F.round(usd_exact("amount", "rate"), 2) * 100).cast("long")
    known = accounts.select(F.col("account_id").alias("to_account")).distinct()
    frauds = disputes.filter("outcome = 'fraud_confirmed'").select("txn_id").distinct().withColumn("fraud", F.lit(True))
    target = F.when(F.col("txn_type") == "transfer_out", F.col("counterparty_account_id"))
    debits = (priced.withColumn("cents", cents).filter("cents > 0").withColumn("target", target)
              .join(known, F.col("target") == F.col("to_account"), "left").join(frauds, "txn_id", "left")
              .select("txn_id", "account_id", "us", "cents", "to_account", F.coalesce("fraud", F.lit(False)).alias("fraud")))
    spark = txns.sparkSession
    root = new_run(f"{shared_dir(spark)}/stolen_money")
    debits = _stored(debits, root, "debits")
    stolen = debits.filter("fraud").select(F.col("to_account").alias("account_id"), "us", "txn_id", F.lit(1).alias("hop"),
                                           F.col("txn_id").alias("fraud_txn_id"), "cents")
    others = debits.filter("not fraud").drop("fraud")

    def state(lots: DataFrame):
        return lots.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*LOT).cast("decimal(38,0)"))).first()

    lots, before = stolen, None
    for step in range(max_steps):
        taken = _stored(_taken(lots.filter("account_id is not null"), others), root, f"taken-{step}")
        carried = taken.groupBy(F.col("debit.to_account").alias("account_id"), "debit.us", "debit.txn_id",
                                (F.col("lot.hop") + 1).alias("hop"), "lot.fraud_txn_id").agg(F.sum("cents").alias("cents"))
        lots = _stored(stolen.unionByName(carried), root, f"lots-{step}")
        if step:
            remove_path(spark, f"{root}/taken-{step - 1}")
            remove_path(spark, f"{root}/lots-{step - 1}")
        if (now := state(lots)) == before:
            break
        before = now
    else:
        raise RuntimeError(f"stolen money still moves after {max_steps} steps")
    passed = taken.select("lot.fraud_txn_id", "lot.hop", "account_id", F.lit(0).cast("long").alias("received"), F.col("cents").alias("passed"))
    both = lots.select("fraud_txn_id", "hop", "account_id", F.col("cents").alias("received"), F.lit(0).cast("long").alias("passed")).unionByName(passed)
    sums = both.groupBy("fraud_txn_id", "hop", "account_id").agg(F.sum("received").alias("received"), F.sum("passed").alias("passed"))

    def usd(c):
        return (c.cast("decimal(26,0)") / 100).cast("decimal(28,2)")

    return sums.select("fraud_txn_id", "hop", "account_id", usd(F.col("received")).alias("received_usd"),
                       usd(F.col("passed")).alias("passed_on_usd"), usd(F.col("received") - F.col("passed")).alias("remaining_usd"))
