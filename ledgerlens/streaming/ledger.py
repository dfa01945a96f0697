"""Streaming ingest and alerting over the ledger feed.

Each query reads its feed with ``readStream`` and a declared schema and
handles every micro-batch in ``foreachBatch``:

1. the micro-batch is merged by ``txn_id`` into a committed current-state
   table (``ledgerlens.plans.incremental``), so repeats change nothing and a
   row arriving days late still replaces or joins its transaction;
2. the output tables are recomputed for the transaction dates the batch
   touched, from that state, and committed under the micro-batch's epoch id.

A restarted query replays the uncommitted epoch from its checkpoint; an
epoch already committed is skipped, so nothing is lost or doubled, and the
final tables equal the batch computation over the whole feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import is_debit, usd_exact
from ledgerlens.functions.time import US_PER_DAY, hour_start, utc_date
from ledgerlens.operators.rates import with_daily_rate
from ledgerlens.plans import fraud
from ledgerlens.plans.incremental import AMOUNT_COLUMNS, DATE_COL, upsert_rows
from ledgerlens.sources.canonical import TXN_COLUMNS, validate_txns
from ledgerlens.sources.schemas import TXNS
from ledgerlens.sources.tables import committed_batches, read_current, write_batch

# Rows may arrive this late after their own timestamp and still count.
LATENESS = "14 days"
# A transaction's last version (a reversal, say) arrives within this time of its day.
SETTLED_US = 30 * US_PER_DAY
# Keys of one day share this many groups of stream state: each call into Python costs as much as thousands of rows.
STATE_GROUPS = 4


def read_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """A folder of Parquet files as a stream, with a declared schema."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def txn_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """The ledger feed as a stream.

    Repeated deliveries stay in: merging into the current state keeps one
    version of each transaction, while a watermark would lose old files that
    are delivered late.
    """
    return read_stream(spark, folder, TXNS, files_per_trigger)


def epoch_name(epoch_id: int) -> str:
    return f"epoch-{epoch_id:012d}"


def _days_around(dates, before: int = 0, after: int = 0) -> list[dt.date]:
    out = set()
    for d in dates:
        for k in range(-before, after + 1):
            out.add(d + dt.timedelta(days=k))
    return sorted(out)


def _clean_on(spark: SparkSession, state_dir: str, accounts: DataFrame, dates: list[dt.date],
              columns: tuple[str, ...] = AMOUNT_COLUMNS) -> DataFrame:
    state = read_current(spark, state_dir, DATE_COL)
    current = state.filter(F.col(DATE_COL).isin(dates)).select(*columns)
    return validate_txns(current, accounts)


def state_group(key: str) -> Column:
    """The group of stream state in which a key's rows of one day are kept."""
    return F.pmod(F.xxhash64(key), F.lit(STATE_GROUPS)).alias("part")


def run_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, mode: str = "append"):
    writer = stream.writeStream.foreachBatch(handler).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def ingest_txns(spark: SparkSession, stream: DataFrame, accounts: DataFrame, root: str, checkpoint: str,
                available_now: bool = True):
    """Maintain the clean transaction table and its quarantine from the ledger stream.

    A transaction whose current version becomes invalid (or valid again)
    moves between the two tables when its date is recomputed.
    """
    state_dir, main_dir, quarantine_dir = f"{root}/state", f"{root}/main", f"{root}/quarantine"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        bid = epoch_name(epoch_id)
        if bid in committed_batches(spark, quarantine_dir):
            return
        dates = upsert_rows(spark, state_dir, bid, batch)
        if not dates:
            return
        checked = _clean_on(spark, state_dir, accounts, dates, TXN_COLUMNS).withColumn(DATE_COL, utc_date("ts"))
        labels = [d.isoformat() for d in dates]
        write_batch(spark, main_dir, bid, checked.filter(F.col("reason").isNull()).drop("reason"), DATE_COL, labels)
        write_batch(spark, quarantine_dir, bid, checked.filter(F.col("reason").isNotNull()), DATE_COL, labels)

    return run_batches(stream, handle, checkpoint, available_now)


def velocity_alerts(spark: SparkSession, stream: DataFrame, accounts: DataFrame, root: str, checkpoint: str,
                    available_now: bool = True):
    """Keep burst alerts (the batch velocity rule) current as transactions arrive.

    A new attempt can change alerts up to one hour after it, so the batch's
    dates and the following day are recomputed, reading one day before them
    for the trailing window.
    """
    state_dir, alert_dir = f"{root}/state", f"{root}/alerts"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        bid = epoch_name(epoch_id)
        if bid in committed_batches(spark, alert_dir):
            return
        dates = upsert_rows(spark, state_dir, bid, batch.select(*AMOUNT_COLUMNS))
        if not dates:
            return
        redo = _days_around(dates, 0, 1)
        checked = _clean_on(spark, state_dir, accounts, _days_around(redo, 1, 0))
        clean = checked.filter(F.col("reason").isNull()).drop("reason")
        alerts = fraud.velocity_bursts(clean).withColumn(DATE_COL, utc_date("ts")).filter(F.col(DATE_COL).isin(redo))
        write_batch(spark, alert_dir, bid, alerts, DATE_COL, [d.isoformat() for d in redo])

    return run_batches(stream, handle, checkpoint, available_now)


def hourly_spend(spark: SparkSession, stream: DataFrame, accounts: DataFrame, daily_rates: DataFrame, root: str,
                 checkpoint: str, available_now: bool = True):
    """Keep hourly posted debit spend per account current as transactions arrive."""
    state_dir, out_dir = f"{root}/state", f"{root}/hourly"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        bid = epoch_name(epoch_id)
        if bid in committed_batches(spark, out_dir):
            return
        dates = upsert_rows(spark, state_dir, bid, batch.select(*AMOUNT_COLUMNS))
        if not dates:
            return
        checked = _clean_on(spark, state_dir, accounts, dates)
        clean = checked.filter(F.col("reason").isNull())
        spend = hourly_spend_batch(clean, daily_rates).withColumn(DATE_COL, utc_date("hour_start"))
        write_batch(spark, out_dir, bid, spend, DATE_COL, [d.isoformat() for d in dates])

    return run_batches(stream, handle, checkpoint, available_now)


def hourly_spend_batch(txns: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Posted debit count and US-dollar spend per account and UTC hour."""
    t = txns.filter((F.col("status") == "posted") & is_debit()).select(
        "account_id", "amount", "currency", "ts", utc_date("ts").alias("_day"))
    priced = with_daily_rate(t, daily_rates, "currency", "_day", "_rate")
    return priced.groupBy("account_id", hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_txns"), F.sum(usd_exact("amount", "_rate")).cast("double").alias("spend_usd"))


def read_table(spark: SparkSession, table_dir: str, column: str = DATE_COL) -> DataFrame | None:
    """Current contents of a table maintained by these queries."""
    t = read_current(spark, table_dir, column)
    return None if t is None else t.drop(column)
