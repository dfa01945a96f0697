"""Incremental maintenance of current-state and daily KPI tables from the ledger feed.

The feed is taken in batches of ingestion days, oldest first. Each batch is
merged into date-partitioned tables (``ledgerlens.sources.tables``) that
rewrite only the dates the batch touches. A batch is named for its days and
their content, so a rerun skips what it has merged and resumes where it left
off, and days that have received more rows since are merged again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import is_credit, is_debit, status_rank, usd_exact
from ledgerlens.functions.time import utc_date
from ledgerlens.operators.dedup import latest_per_key
from ledgerlens.operators.rates import with_daily_rate
from ledgerlens.sources.canonical import TXN_COLUMNS, current_versions, validate_txns
from ledgerlens.sources.tables import commit_log, committed_batches, read_current, write_batch

DATE_COL = "txn_date"
# What cleaning, counts and amounts need of a transaction: a state kept for these alone leaves out the long texts.
AMOUNT_COLUMNS = ("txn_id", "account_id", "ts", "ingested_at", "txn_type", "status", "amount", "currency")


def ingestion_batches(raw_txns: DataFrame, days_per_batch: int = 1) -> list[tuple[dt.date | None, dt.date | None, str]]:
    """Consecutive ranges of UTC ingestion days present in the feed, oldest first, each with its batch id.

    The id holds the number of rows and the sum of their hashes. Only one row
    for each day reaches the Spark driver (a few hundred per year). Rows without
    an ingestion time are a batch of their own, without days, before all others.
    """
    content = F.sum(F.xxhash64(*raw_txns.columns).cast("decimal(38,0)"))
    found = [tuple(r) for r in raw_txns.groupBy(utc_date("ingested_at")).agg(F.count(F.lit(1)), content).collect()]
    undated = [(None, None, f"undated_{n}_{int(h) % 2**64:016x}") for day, n, h in found if day is None]
    days = sorted(x for x in found if x[0] is not None)
    groups = [days[i:i + days_per_batch] for i in range(0, len(days), days_per_batch)]
    return undated + [
        (g[0][0], g[-1][0], f"{g[0][0]}_{g[-1][0]}_{sum(n for _, n, _ in g)}_{sum(int(h) for *_, h in g) % 2**64:016x}")
        for g in groups]


def merge_versions(existing: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """The current version per ``txn_id`` over existing target rows and a batch."""
    rows = batch_rows if existing is None else existing.select(*batch_rows.columns).unionByName(batch_rows)
    best = latest_per_key(rows, ["txn_id"], [F.col("ingested_at").desc(), status_rank("status").desc(),
                                             F.col("amount").desc_nulls_last()], few=True)
    return best.withColumn(DATE_COL, utc_date("ts"))


def touched_dates(target: DataFrame | None, rows: DataFrame) -> set:
    """Transaction dates a batch changes: its own rows' dates and the dates
    where the target already holds one of its transactions."""
    dates = {r[0] for r in rows.select(utc_date("ts")).distinct().collect()}
    if target is not None:
        hit = target.join(rows.select("txn_id").distinct(), "txn_id", "left_semi").select(DATE_COL).distinct()
        dates |= {r[0] for r in hit.collect()}
    return dates


def upsert_rows(spark: SparkSession, target_dir: str, batch: str, raw_rows: DataFrame) -> list[dt.date]:
    """Merge raw feed rows into the current-state table as batch ``batch``.

    Returns the transaction dates the batch changes. A batch that is already
    committed is not written again; its dates are still returned so that
    tables derived from the state can finish a batch that stopped midway.
    """
    for entry in commit_log(spark, target_dir):
        if entry["batch"] == batch:
            return sorted(dt.date.fromisoformat(d) for d in entry["partitions"])
    # Read three times: for the dates, for those of earlier versions, and for the merge.
    rows = current_versions(raw_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        target = read_current(spark, target_dir, DATE_COL)
        dates = touched_dates(target, rows)
        existing = None if target is None else target.filter(F.col(DATE_COL).isin(sorted(dates)))
        merged = merge_versions(existing, rows)
        write_batch(spark, target_dir, batch, merged, DATE_COL, [d.isoformat() for d in dates])
    finally:
        rows.unpersist()
    return sorted(dates)


def upsert_batch(spark: SparkSession, target_dir: str, raw_txns: DataFrame, lo: dt.date | None, hi: dt.date | None,
                 batch: str) -> list[dt.date]:
    """Merge the rows ingested on UTC days ``[lo, hi]``, or those without an ingestion time, into the current-state table."""
    if lo is None or hi is None:
        return upsert_rows(spark, target_dir, batch, raw_txns.filter("ingested_at is null"))
    # Compared with instants, so that the filter reaches the Parquet scan.
    start, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (lo, hi + dt.timedelta(days=1)))
    at = F.col("ingested_at")
    return upsert_rows(spark, target_dir, batch, raw_txns.filter((at >= F.lit(start)) & (at < F.lit(end))))


def upsert_txns(spark: SparkSession, target_dir: str, raw_txns: DataFrame, days_per_batch: int = 1) -> DataFrame:
    """Run every pending ingestion batch and return the current-state table."""
    for lo, hi, batch in ingestion_batches(raw_txns, days_per_batch):
        upsert_batch(spark, target_dir, raw_txns, lo, hi, batch)
    return read_current(spark, target_dir, DATE_COL).select(*TXN_COLUMNS)


def daily_kpis(clean: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Per UTC date of ts: posted count, posted debit and credit US dollars, declines, active accounts."""
    t = clean.select("account_id", "status", "txn_type", "amount", "currency", utc_date("ts").alias(DATE_COL))
    priced = with_daily_rate(t, daily_rates, "currency", DATE_COL, "_rate")
    posted = F.col("status") == "posted"
    v = usd_exact("amount", "_rate")
    g = priced.groupBy(DATE_COL).agg(
        F.count_if(posted).cast("long").alias("n_posted"),
        F.coalesce(F.sum(F.when(posted & is_debit(), v)), F.lit(0)).cast("double").alias("posted_debit_usd"),
        F.coalesce(F.sum(F.when(posted & is_credit(), v)), F.lit(0)).cast("double").alias("posted_credit_usd"),
        F.count_if(F.col("status") == "declined").cast("long").alias("n_declined"),
        F.countDistinct(F.when(posted, F.col("account_id"))).alias("n_active_accounts"))
    return g


def maintain_daily(spark: SparkSession, txn_dir: str, out_dir: str, raw_txns: DataFrame, accounts: DataFrame,
                   summarise: Callable[[DataFrame], DataFrame], days_per_batch: int = 1) -> DataFrame | None:
    """Keep a table with rows for each transaction date current: each batch recomputes only the dates it touched.

    ``summarise`` makes the rows, with the date in ``txn_date``, from the
    ``AMOUNT_COLUMNS`` of clean transactions. A late row lands in its own date. A date's rows are always
    recomputed from its full current state, so the table equals a
    recomputation over the whole feed whatever the order of arrival.
    """
    done = committed_batches(spark, out_dir)
    raw_txns = raw_txns.select(*AMOUNT_COLUMNS)
    for lo, hi, batch in ingestion_batches(raw_txns, days_per_batch):
        if batch in done:
            continue
        dates = upsert_batch(spark, txn_dir, raw_txns, lo, hi, batch)
        state = read_current(spark, txn_dir, DATE_COL)
        current = state.filter(F.col(DATE_COL).isin(dates)).select(*AMOUNT_COLUMNS)
        checked = validate_txns(current, accounts)
        clean = checked.filter(F.col("reason").isNull()).drop("reason")
        # A date left without clean transactions gets no row.
        write_batch(spark, out_dir, batch, summarise(clean), DATE_COL, [d.isoformat() for d in dates])
    return read_current(spark, out_dir, DATE_COL)


def daily_kpi_incremental(spark: SparkSession, state_dir: str, raw_txns: DataFrame, accounts: DataFrame,
                          daily_rates: DataFrame, days_per_batch: int = 1) -> DataFrame:
    """The daily KPI table, kept current batch by batch."""
    out = maintain_daily(spark, f"{state_dir}/txns_current", f"{state_dir}/daily_kpi", raw_txns, accounts,
                         lambda clean: daily_kpis(clean, daily_rates), days_per_batch)
    return out.select(DATE_COL, "n_posted", "posted_debit_usd", "posted_credit_usd", "n_declined", "n_active_accounts")
