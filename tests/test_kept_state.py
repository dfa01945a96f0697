"""What incremental tables and models keep grows with what they need, not with the width or partitions of the feed."""

from pyspark.sql import functions as F
from ledgerlens.plans.incremental import AMOUNT_COLUMNS, DATE_COL, daily_kpis, maintain_daily, upsert_txns
from ledgerlens.sources.schemas import TXNS
from ledgerlens.sources.sinks import new_run, shared_dir
from ledgerlens.sources.tables import read_current
from ledgerlens.streaming import ledger


def _feed(spark, first, n):
    """Made-up deposits of one account, a minute apart."""
    at = F.timestamp_seconds(1_709_283_600 + F.col("id") * 60)
    values = {"txn_id": F.col("id"), "account_id": F.lit(1), "amount": F.lit(5), "currency": F.lit("USD"), "txn_type": F.lit("deposit"),
              "status": F.lit("posted"), "ts": at, "ingested_at": at, "description": F.lit("salary")}
    return spark.range(first, first + n).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TXNS])


def test_daily_state_leaves_out_texts_and_still_reads_full_rows(spark):
    root = new_run(f"{shared_dir(spark)}/kept")
    accounts = spark.createDataFrame([(1,)], "account_id long")
    rates = spark.sql("select 'USD' currency, date'2024-03-01' rate_date, cast(1 as decimal(18,8)) usd_per_unit")
    # A state that holds whole transactions is carried on.
    upsert_txns(spark, f"{root}/txns", _feed(spark, 0, 10))
    days = maintain_daily(spark, f"{root}/txns", f"{root}/days", _feed(spark, 0, 30), accounts, lambda clean: daily_kpis(clean, rates))
    assert [(r.n_posted, r.posted_credit_usd) for r in days.collect()] == [(30, 150.0)]
    assert set(read_current(spark, f"{root}/txns", DATE_COL).columns) == {*AMOUNT_COLUMNS, DATE_COL}


def test_burst_alerts_keep_no_texts(spark):
    root = new_run(f"{shared_dir(spark)}/kept")
    _feed(spark, 0, 6).coalesce(1).write.parquet(f"{root}/feed")
    ledger.velocity_alerts(spark, ledger.txn_stream(spark, f"{root}/feed"), spark.createDataFrame([(1,)], "account_id long"),
                           f"{root}/out", f"{root}/checkpoint")
    assert {(r.txn_id, r.n_in_window) for r in ledger.read_table(spark, f"{root}/out/alerts").collect()} == {(4, 5), (5, 6)}
    assert set(read_current(spark, f"{root}/out/state", DATE_COL).columns) == {*AMOUNT_COLUMNS, DATE_COL}
