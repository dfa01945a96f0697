"""Transaction facts on small hand-made tables, and the whole reporting database."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerlens import jobs
from ledgerlens.plans import warehouse
from ledgerlens.sources.sinks import dataset_dir, latest_run

at = lambda day, hour=0: dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def test_facts_point_to_the_version_of_their_time(spark):
    versions = spark.createDataFrame(
        [(1, 1, at(2), at(5), "retail"), (1, 2, at(5), at(5), "student"), (1, 3, at(5), None, "premier"), (2, 1, at(1), at(4), "retail")],
        "customer_id long, version int, valid_from timestamp, valid_to timestamp, segment string")
    accounts = spark.createDataFrame([(10, 1, 101), (20, 2, 999), (30, 77, None)], "account_id long, customer_id long, branch_id long")
    rows = [(1, 10, at(1)), (2, 10, at(2)), (3, 10, at(4, 23)), (4, 10, at(5)), (5, 20, at(3)), (6, 20, at(4)), (7, 30, at(4))]
    kinds = ["fee", "deposit", "fee", "fee", "refund", "fee", "fee"]
    txns = spark.createDataFrame(
        [(*r, k, "posted", Decimal(10), "XXX" if r[0] == 6 else "EUR", 5 if r[0] < 4 else 6) for r, k in zip(rows, kinds, strict=True)],
        "txn_id long, account_id long, ts timestamp, txn_type string, status string, amount decimal(18,2), currency string, merchant_id long")
    rates = spark.createDataFrame([("EUR", dt.date(2024, 3, d), Decimal("1.5")) for d in range(1, 9)],
                                  "currency string, rate_date date, usd_per_unit decimal(18,8)")
    branches, merchants = spark.createDataFrame([(101,)], "branch_id long"), spark.createDataFrame([(5,)], "merchant_id long")
    facts = warehouse.transaction_facts(txns, versions, accounts, branches, merchants, rates)
    found = {r.txn_id: (r.customer_id, r.customer_version, r.segment, r.branch_id, r.merchant_id, r.signed_usd) for r in facts.collect()}
    assert found == {
        1: (1, None, None, 101, 5, -15.0), 2: (1, 1, "retail", 101, 5, 15.0), 3: (1, 1, "retail", 101, 5, -15.0),
        4: (1, 3, "premier", 101, None, -15.0), 5: (2, 1, "retail", None, None, 15.0), 6: (2, None, None, None, None, None),
        7: (None, None, None, None, None, -15.0)}
    dims = {"customers": versions.filter("version != 3"), "accounts": accounts.filter("account_id != 30"), "branches": branches,
            "merchants": merchants, "days": warehouse.calendar_days(facts)}
    assert warehouse.missing_keys(facts, dims) == {"customers": 1, "accounts": 1}
    assert dims["days"].count() == 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_rerun_leaves_the_same_tables(spark, data_root, folder):
    data_dir, runs = os.path.join(data_root, folder), []
    for _ in range(2):
        facts = jobs.reporting_warehouse(spark, data_dir)
        run = latest_run(spark, f"{dataset_dir(spark, data_dir)}/warehouse")
        runs.append({t: spark.read.parquet(f"{run}/{t}") for t in ("transactions", *warehouse.KEYS)})
    assert facts.count() == facts.select("txn_id").distinct().count() == jobs.load_txns(spark, data_dir).count()
    for name, first in runs[0].items():
        assert first.exceptAll(runs[1][name]).isEmpty() and runs[1][name].exceptAll(first).isEmpty()
        keys = list(warehouse.KEYS.get(name, {"txn_id": "txn_id"}).values())
        assert first.groupBy(*keys).count().filter("count > 1").isEmpty(), name
