"""Declined payments that no successful payment follows, as a stream with expiring state.

State is kept by day, for many accounts together, so a very busy account
spreads over as many groups as it has days, and a group forgets everything at
once when no row can change its alerts any more. A payment made early in a day also counts
for declines late on the day before and is sent to both days.

A group remembers the current version of its payments. When a version is
replaced (a pending payment posts, a posted one is reversed) or a late row
arrives, the group raises or withdraws just the alerts that change. The alert
table is keyed by ``txn_id`` and takes these changes in, one commit for each
micro-batch, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlens.functions.money import status_rank
from ledgerlens.functions.time import US_PER_DAY, US_PER_HOUR, epoch_us, floor_div
from ledgerlens.plans.incremental import DATE_COL
from ledgerlens.sources.canonical import normalise_txns, validate_txns, with_canonical
from ledgerlens.sources.tables import committed_batches, read_current, write_batch
from ledgerlens.streaming.alerts import apply_changes
from ledgerlens.streaming.ledger import LATENESS, SETTLED_US, epoch_name, run_batches, state_group

PAYMENTS = ("card_purchase", "bill_payment", "transfer_out")
WINDOW_US = 6 * US_PER_HOUR
NEITHER, POSTED, DECLINED = 0, 1, 2

NO_ID = -(1 << 63)
STATE = ("account_id array<long>, txn_id array<long>, us array<long>, ingested array<long>, rank array<long>, cents array<long>, "
         "txn_type array<string>, outcome array<long>, alerted array<long>")
CHANGES = "txn_id long, account_id long, us long, txn_type string, cents long, alert boolean, latest_us long"


def _review(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take new versions of some accounts' payments of one day in, and return the alerts that change.

    The first row returned only tells the latest time of a clean transaction seen.
    """
    day = int(key[1])
    if state.hasTimedOut:
        state.remove()
        return
    held = {row[:2]: row for row in zip(*state.get, strict=True)} if state.exists else {}
    latest, touched = None, set()
    for frame in frames:
        clean = frame.us[frame.clean]
        latest = max([*clean, latest] if latest is not None else clean, default=None)
        for r in frame[frame.payment].itertuples(index=False):
            own = (r.account_id, r.txn_id)
            old = held.get(own)
            if old is None or (r.ingested, r.rank, r.cents) > old[3:6]:
                held[own] = (*own, r.us, r.ingested, r.rank, r.cents, r.txn_type, r.outcome, old[8] if old else 0)
                touched.add(r.account_id)
    changes = [(None, None, None, None, None, None, latest)]
    posted = defaultdict(list)
    for us, account_id in sorted((x[2], x[0]) for x in held.values() if x[7] == POSTED and x[0] in touched):
        posted[account_id].append(us)
    for account_id, txn_id, us, *version, txn_type, outcome, alerted in list(held.values()):
        if account_id in touched and us // US_PER_DAY == day:
            paid = posted[account_id]
            after = bisect_right(paid, us)
            alert = int(outcome == DECLINED and not (after < len(paid) and paid[after] <= us + WINDOW_US))
            if alert != alerted:
                held[account_id, txn_id] = (account_id, txn_id, us, *version, txn_type, outcome, alert)
                changes.append((None if txn_id == NO_ID else txn_id, account_id, us, txn_type, version[2], bool(alert), latest))
    if held:
        state.update(tuple(list(column) for column in zip(*held.values(), strict=True)))
        expires_ms = ((day + 1) * US_PER_DAY + SETTLED_US) // 1000
        state.setTimeoutTimestamp(max(expires_ms, state.getCurrentWatermarkMs() + 1))
    columns = ["txn_id", "account_id", "us", "txn_type", "cents", "alert", "latest_us"]
    yield pd.DataFrame(changes, columns=columns).astype({c: "Int64" for c in ("txn_id", "account_id", "us", "cents", "latest_us")})


def alert_changes(stream: DataFrame, accounts: DataFrame) -> DataFrame:
    """Alerts raised (``alert`` true) and withdrawn (false) as ledger rows stream in.

    Time is measured by ``ingested_at``, the order of arrival: files may be
    delivered up to ``LATENESS`` late before a group's state expires.
    """
    t = validate_txns(normalise_txns(stream.withWatermark("ingested_at", LATENESS)), accounts)
    clean, payment = F.col("reason").isNull(), F.coalesce(F.col("txn_type").isin(*PAYMENTS), F.lit(False))
    outcome = F.when(clean & (F.col("status") == "posted"), POSTED).when(clean & (F.col("status") == "declined"), DECLINED).otherwise(NEITHER)
    us = epoch_us("ts")
    early = payment & (F.pmod(us, F.lit(US_PER_DAY)) < WINDOW_US)
    day = floor_div(us, US_PER_DAY)
    rows = t.select(
        F.coalesce("txn_id", F.lit(NO_ID)).alias("txn_id"), "account_id", state_group("account_id"), "ingested_at", us.alias("us"), epoch_us("ingested_at").alias("ingested"),
        status_rank("status").cast("long").alias("rank"), F.coalesce((F.col("amount") * 100).cast("long"), F.lit(-1).cast("long")).alias("cents"),
        "txn_type", outcome.cast("long").alias("outcome"), payment.alias("payment"), clean.alias("clean"),
        F.explode(F.when(early, F.array(day, day - 1)).otherwise(F.array(day))).alias("day"))
    return rows.filter("account_id is not null and day is not null").groupBy("part", "day").applyInPandasWithState(
        _review, CHANGES, STATE, "update", GroupStateTimeout.EventTimeTimeout)


def unrecovered_declines(spark: SparkSession, stream: DataFrame, accounts: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True):
    """Keep the table of declined payments without a successful one in the six hours after them."""
    alert_dir, clock_dir = f"{root}/alerts", f"{root}/clock"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        bid = epoch_name(epoch_id)
        if bid in committed_batches(spark, alert_dir):
            return
        batch = batch.persist()
        try:
            latest = batch.agg(F.max("latest_us")).first()[0]
            if latest is None:
                return
            clock = spark.createDataFrame([(latest,)], "latest_us long").withColumn(DATE_COL, F.lit(bid))
            write_batch(spark, clock_dir, bid, clock, DATE_COL, [bid])
            changes = batch.filter("txn_id is not null").select(
                "txn_id", "account_id", F.timestamp_micros("us").alias("ts"), "txn_type",
                (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("amount"), "alert")
            apply_changes(spark, alert_dir, bid, changes, ["txn_id"])
        finally:
            batch.unpersist()

    return run_batches(alert_changes(stream, accounts), handle, checkpoint, available_now, mode="update")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts whose six hours had passed by the latest clean transaction."""
    alerts, clock = (read_current(spark, f"{root}/{name}", DATE_COL) for name in ("alerts", "clock"))
    if alerts is None or clock is None:
        return spark.createDataFrame([], "txn_id long, account_id long, ts timestamp, txn_type string, amount decimal(18,2)")
    latest = clock.agg(F.max("latest_us")).first()[0]
    return alerts.filter(epoch_us("ts") + WINDOW_US <= latest).drop(DATE_COL)


# Reference SQL (DuckDB) for the alerts once the whole feed has been read.
UNRECOVERED_DECLINES_SQL = with_canonical("""
, p AS (SELECT * FROM clean_txns WHERE txn_type IN ('card_purchase', 'bill_payment', 'transfer_out'))
SELECT txn_id, account_id, ts, txn_type, amount FROM p d
WHERE status = 'declined' AND ts + INTERVAL 6 HOUR <= (SELECT max(ts) FROM clean_txns)
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.account_id = d.account_id AND p.status = 'posted'
                  AND p.ts > d.ts AND p.ts <= d.ts + INTERVAL 6 HOUR)
""")
