"""Takeover alerts from made-up sign-ins and payments whose streams run at different paces."""

import datetime as dt
import random
import time
from decimal import Decimal

from ledgerlens.plans.logins import failed_logins_then_transfer
from ledgerlens.sources.canonical import load_txns
from ledgerlens.sources.schemas import LOGINS, TXNS
from ledgerlens.sources.sinks import new_run, shared_dir
from ledgerlens.streaming import ledger, takeovers

T0 = dt.datetime(2024, 3, 1, 20, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def test_stream_equals_the_batch_rule_and_forgets(spark):
    root = new_run(f"{shared_dir(spark)}/takeovers")
    accounts = spark.createDataFrame([(10 + c, c) for c in range(3)], "account_id long, customer_id long")
    r = random.Random(4)

    def login(i, customer, hours, success):
        values = {"login_id": i, "customer_id": customer, "ts": T0 + hours * HOUR, "ip_address": "-", "success": success}
        return tuple(values.get(name) for name in LOGINS.fieldNames())

    def txn(i, customer, hours, status, arrives):
        values = {"txn_id": i, "account_id": 10 + customer, "ts": T0 + hours * HOUR, "ingested_at": T0 + arrives * HOUR,
                  "txn_type": r.choice(["transfer_out", "card_purchase", "fee"]), "status": status, "amount": Decimal(5), "currency": "USD"}
        return tuple(values.get(name) for name in TXNS.fieldNames())

    logins = [login(i, r.randrange(3), r.randrange(72 * 4) / 4, r.random() < 0.3) for i in range(400)]
    txns = [txn(i, r.randrange(3), r.randrange(80 * 4) / 4, r.choice(["posted", "posted", "declined"]), 90) for i in range(150)]
    reversed_later = [(*x[:3], x[3] + 200 * HOUR, *x[4:5], "reversed", *x[6:]) for x in txns[:40]]
    assert TXNS.fieldNames()[3:6] == ["ingested_at", "txn_type", "status"]

    def deliver(new_logins, new_txns):
        for name, rows, schema in (("logins", new_logins, LOGINS), ("txns", new_txns, TXNS)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        time.sleep(1.1)
        q = takeovers.takeover_alerts(spark, ledger.txn_stream(spark, f"{root}/txns"), ledger.read_stream(spark, f"{root}/logins", LOGINS),
                                      accounts, f"{root}/out", f"{root}/checkpoint")
        found = sorted(map(tuple, takeovers.read_alerts(spark, f"{root}/out").collect()))
        clean = load_txns(spark.read.schema(TXNS).parquet(f"{root}/txns"), accounts).clean
        want = failed_logins_then_transfer(spark.read.schema(LOGINS).parquet(f"{root}/logins"), clean, accounts)
        assert found == sorted(map(tuple, want.collect()))
        return found, q.lastProgress["stateOperators"][0]["numRowsTotal"]

    first, _ = deliver(logins, txns[:20])
    second, held = deliver([], txns[20:])
    third, _ = deliver([], reversed_later)
    assert first and len(second) > len(third) > len(first) and held > 3
    # Only when both streams have moved on is the state forgotten; the alerts stay.
    deliver([login(900, 0, 2400, True)], [txn(900, 0, 2400, "posted", 2400)])
    last, held = deliver([login(901, 0, 2401, True)], [txn(901, 0, 2401, "posted", 2401)])
    assert last == third and held <= 2


def test_customers_share_groups_of_state(spark):
    root = new_run(f"{shared_dir(spark)}/shared-takeovers")
    accounts = spark.range(100).selectExpr("id as account_id", "id as customer_id")
    noon = T0.replace(hour=12)
    # Made-up sign-ins: six failures and a success for every customer, then a payment.
    logins = [{"login_id": 10 * c + k, "customer_id": c, "ts": noon + k * HOUR / 10, "success": k == 6} for c in range(100) for k in range(7)]
    txns = [{"txn_id": c, "account_id": c, "ts": noon + HOUR, "ingested_at": noon + HOUR, "txn_type": "transfer_out", "status": "posted",
             "amount": Decimal(5), "currency": "USD"} for c in range(0, 100, 2)]
    for name, rows, schema in (("logins", logins, LOGINS), ("txns", txns, TXNS)):
        spark.createDataFrame([tuple(x.get(f) for f in schema.fieldNames()) for x in rows], schema).coalesce(1).write.parquet(f"{root}/{name}")
    q = takeovers.takeover_alerts(spark, ledger.txn_stream(spark, f"{root}/txns"), ledger.read_stream(spark, f"{root}/logins", LOGINS),
                                  accounts, f"{root}/out", f"{root}/checkpoint")
    found = {(x.customer_id, x.login_id, x.txn_id, x.n_failed) for x in takeovers.read_alerts(spark, f"{root}/out").collect()}
    assert found == {(c, 10 * c + 6, c, 6) for c in range(0, 100, 2)}
    assert q.lastProgress["stateOperators"][0]["numRowsTotal"] <= ledger.STATE_GROUPS
