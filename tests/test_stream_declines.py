"""Alerts on declined payments that stay without a successful one, from made-up ledger rows that arrive file by file."""

import datetime as dt
import time
from decimal import Decimal

from ledgerlens.sources.schemas import TXNS
from ledgerlens.sources.sinks import new_run, shared_dir
from ledgerlens.streaming import declines, ledger

T0 = dt.datetime(2024, 3, 1, 20, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def row(txn_id, account, hours, status, arrives=None, kind="card_purchase", amount=Decimal(5)):
    ts = T0 + hours * HOUR
    values = {"txn_id": txn_id, "account_id": account, "ts": ts, "ingested_at": T0 + (hours if arrives is None else arrives) * HOUR,
              "txn_type": kind, "status": status, "amount": amount, "currency": "USD"}
    return tuple(values.get(name) for name in TXNS.fieldNames())


def test_alerts_follow_late_rows_and_expire(spark):
    root = new_run(f"{shared_dir(spark)}/declines")
    accounts = spark.createDataFrame([(1,), (2,)], "account_id long")

    def deliver(*rows):
        spark.createDataFrame(rows, TXNS).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        time.sleep(1.1)
        q = declines.unrecovered_declines(spark, ledger.txn_stream(spark, f"{root}/feed"), accounts, f"{root}/out", f"{root}/checkpoint")
        state = q.lastProgress["stateOperators"][0]["numRowsTotal"]
        return {x.txn_id for x in declines.read_alerts(spark, f"{root}/out").collect()}, state

    # 1 is paid for just six hours later, on the next day; 3 just too late; 5 only at its own instant.
    found, held = deliver(
        row(1, 1, 0, "declined"), row(2, 1, 6, "posted"), row(3, 1, -10, "declined", kind=" Bill_Payment"), row(4, 2, 0, "posted"),
        row(5, 2, 0, "declined"), row(6, 9, 0, "declined"), row(7, 2, 1, "declined", kind="withdrawal"),
        row(8, 2, 7, "posted", kind="deposit"), row(9, 2, 6.5, "declined"), row(1, 1, 0, "pending", arrives=-0.1))
    assert found == {3, 5} and held > 0
    # The payment is reversed and another one arrives late; time moves on past the open decline.
    found, _ = deliver(row(2, 1, 6, "reversed", arrives=200), row(10, 2, 3, "posted", arrives=200), row(11, 2, 20, "posted"))
    assert found == {1, 3, 9}
    # Long after, the old groups are forgotten but their alerts stay.
    found, _ = deliver(row(12, 1, 2400, "posted"))
    assert found == {1, 3, 9}
    found, held = deliver(row(13, 1, 2401, "posted"))
    assert found == {1, 3, 9} and held == 1


def test_accounts_share_groups_of_state(spark):
    root = new_run(f"{shared_dir(spark)}/shared-declines")
    accounts = spark.range(1, 201).withColumnRenamed("id", "account_id")
    rows = [row(a, a, 0, "declined") for a in range(1, 201)] + [row(200 + a, a, 1, "posted") for a in range(1, 201, 2)]
    spark.createDataFrame([*rows, row(900, 1, 12, "pending")], TXNS).coalesce(1).write.parquet(f"{root}/feed")
    q = declines.unrecovered_declines(spark, ledger.txn_stream(spark, f"{root}/feed"), accounts, f"{root}/out", f"{root}/checkpoint")
    assert {x.txn_id for x in declines.read_alerts(spark, f"{root}/out").collect()} == set(range(2, 201, 2))
    # Two days, as the last row is early on the day after.
    assert q.lastProgress["stateOperators"][0]["numRowsTotal"] <= 2 * ledger.STATE_GROUPS
