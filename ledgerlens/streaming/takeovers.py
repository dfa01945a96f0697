"""Payments that follow a run of failed sign-ins, joined from two streams with bounded state.

Sign-ins and payments meet in groups of customers by day of the successful
sign-in. Failures late on the day before and payments early on the day after
belong to the group too. Each group remembers its sign-ins and the current
version of its payments and forgets them once both streams have passed the
time in which rows can still arrive, so state covers a few weeks, not the
whole history. A change (a late row, a reversed payment) raises or withdraws
just the alerts that it touches.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlens.functions.money import status_rank
from ledgerlens.functions.time import US_PER_DAY, US_PER_HOUR, epoch_us, floor_div
from ledgerlens.plans.incremental import DATE_COL
from ledgerlens.sources.canonical import normalise_txns, validate_txns
from ledgerlens.sources.tables import committed_batches, read_current
from ledgerlens.streaming.alerts import apply_changes
from ledgerlens.streaming.ledger import LATENESS, SETTLED_US, epoch_name, run_batches, state_group

MIN_FAILED = 5
FAIL_WINDOW_US = 3 * US_PER_HOUR
SPEND_WINDOW_US = 6 * US_PER_HOUR

STATE = ("login_customer array<long>, login_id array<long>, login_us array<long>, success array<boolean>, "
         "txn_customer array<long>, txn_id array<long>, txn_us array<long>, ingested array<long>, rank array<long>, cents array<long>, posted array<boolean>, "
         "alert_customer array<long>, alert_login array<long>, alert_txn array<long>, alert_failed array<long>")
CHANGES = "login_id long, txn_id long, customer_id long, n_failed long, us long, cents long, alert boolean"


def _match(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take some customers' new sign-ins and payments around a day in, and return the alerts that change."""
    day = int(key[1])
    if state.hasTimedOut:
        state.remove()
        return
    columns = state.get if state.exists else ([],) * 15
    logins = {x[:2]: x for x in zip(*columns[:4], strict=True)}
    txns = {x[:2]: x for x in zip(*columns[4:11], strict=True)}
    before = {x[:3]: x[3] for x in zip(*columns[11:], strict=True)}
    touched = set()
    for frame in frames:
        for r in frame.itertuples(index=False):
            own = (r.customer_id, r.id)
            touched.add(r.customer_id)
            if r.login:
                logins[own] = (*own, r.us, r.good)
            elif own not in txns or (r.ingested, r.rank, r.cents) > txns[own][3:6]:
                txns[own] = (*own, r.us, r.ingested, r.rank, r.cents, r.good)
    failed, paid = defaultdict(list), defaultdict(list)
    for customer_id, _, us, success in logins.values():
        if not success and customer_id in touched:
            failed[customer_id].append(us)
    for customer_id, txn_id, us, *_, good in txns.values():
        if good and customer_id in touched:
            paid[customer_id].append((us, txn_id))
    for times in (*failed.values(), *paid.values()):
        times.sort()
    now = {alert: n for alert, n in before.items() if alert[0] not in touched}
    for customer_id, login_id, us, success in logins.values():
        if success and us // US_PER_DAY == day and customer_id in failed:
            fails, spent = failed[customer_id], paid[customer_id]
            n = bisect_left(fails, us) - bisect_left(fails, us - FAIL_WINDOW_US)
            if n >= MIN_FAILED:
                reach = slice(bisect_left(spent, (us,)), bisect_right(spent, (us + SPEND_WINDOW_US, float("inf"))))
                now.update({(customer_id, login_id, txn_id): n for _, txn_id in spent[reach]})
    changes = [(login_id, txn_id, customer_id, now.get((customer_id, login_id, txn_id)), txns[customer_id, txn_id][2],
                txns[customer_id, txn_id][5], (customer_id, login_id, txn_id) in now)
               for customer_id, login_id, txn_id in sorted(before.keys() | now.keys())
               if before.get((customer_id, login_id, txn_id)) != now.get((customer_id, login_id, txn_id))]
    state.update(tuple(list(c) for rows, width in ((logins.values(), 4), (txns.values(), 7), ([(*p, n) for p, n in now.items()], 4))
                       for c in (zip(*rows, strict=True) if rows else ((),) * width)))
    state.setTimeoutTimestamp(max(((day + 1) * US_PER_DAY + SETTLED_US) // 1000, state.getCurrentWatermarkMs() + 1))
    if changes:
        yield pd.DataFrame(changes, columns=["login_id", "txn_id", "customer_id", "n_failed", "us", "cents", "alert"]).astype({"n_failed": "Int64"})


def alert_changes(txn_stream: DataFrame, login_stream: DataFrame, accounts: DataFrame) -> DataFrame:
    """Alerts raised (``alert`` true) and withdrawn (false) as both feeds stream in.

    The slower stream sets the pace at which state expires, so either may run
    ahead of the other.
    """
    us = epoch_us("ts")
    day, time = floor_div(us, US_PER_DAY), F.pmod(us, F.lit(US_PER_DAY))
    none = F.lit(0).cast("long")
    late_failure = ~F.col("success") & (time >= US_PER_DAY - FAIL_WINDOW_US)
    logins = login_stream.withWatermark("ts", LATENESS).select(
        F.col("ts").alias("seen"), "customer_id", F.lit(True).alias("login"), F.col("login_id").alias("id"), us.alias("us"),
        none.alias("ingested"), none.alias("rank"), none.alias("cents"), F.col("success").alias("good"),
        F.explode(F.when(late_failure, F.array(day, day + 1)).otherwise(F.array(day))).alias("day"))
    t = validate_txns(normalise_txns(txn_stream.withWatermark("ingested_at", LATENESS)), accounts)
    t = t.filter(F.col("txn_type").isin("transfer_out", "card_purchase")).join(accounts.select("account_id", "customer_id"), "account_id")
    payments = t.select(
        F.col("ingested_at").alias("seen"), "customer_id", F.lit(False).alias("login"), F.col("txn_id").alias("id"), us.alias("us"),
        epoch_us("ingested_at").alias("ingested"), status_rank("status").cast("long").alias("rank"),
        F.coalesce((F.col("amount") * 100).cast("long"), F.lit(-1).cast("long")).alias("cents"),
        (F.col("reason").isNull() & (F.col("status") == "posted")).alias("good"),
        F.explode(F.when(time < SPEND_WINDOW_US, F.array(day, day - 1)).otherwise(F.array(day))).alias("day"))
    rows = logins.unionByName(payments).filter("customer_id is not null and id is not null and day is not null")
    return rows.withColumn("part", state_group("customer_id")).groupBy("part", "day").applyInPandasWithState(
        _match, CHANGES, STATE, "update", GroupStateTimeout.EventTimeTimeout)


def takeover_alerts(spark: SparkSession, txn_stream: DataFrame, login_stream: DataFrame, accounts: DataFrame, root: str,
                    checkpoint: str, available_now: bool = True):
    """Keep the alerts of ``failed_logins_then_transfer`` current, one row for each sign-in and payment."""
    alert_dir = f"{root}/alerts"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        bid = epoch_name(epoch_id)
        if bid in committed_batches(spark, alert_dir):
            return
        batch = batch.persist()
        try:
            changes = batch.select("login_id", "txn_id", "customer_id", "n_failed", F.timestamp_micros("us").alias("ts"),
                                   (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("amount"), "alert")
            apply_changes(spark, alert_dir, bid, changes, ["login_id", "txn_id"])
        finally:
            batch.unpersist()

    return run_batches(alert_changes(txn_stream, login_stream, accounts), handle, checkpoint, available_now, mode="update")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    alerts = read_current(spark, f"{root}/alerts", DATE_COL)
    if alerts is None:
        return spark.createDataFrame([], "login_id long, txn_id long, customer_id long, n_failed long, ts timestamp, amount decimal(18,2)")
    return alerts.drop(DATE_COL)
