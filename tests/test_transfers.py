"""Paired transfers against a plain search, on transfers made up for the test."""

import datetime as dt
import random
from decimal import Decimal

from ledgerlens.plans.transfers import internal_transfer_reconciliation

UTC = dt.timezone.utc
START = dt.datetime(2024, 2, 1, tzinfo=UTC)
SCHEMA = ("txn_id long, account_id long, ts timestamp, txn_type string, status string, amount decimal(18,2), currency string, "
          "counterparty_account_id long")


def plain_partners(rows, hours=24):
    rows = sorted((r for r in rows if r[4] == "posted" and r[3] in ("transfer_out", "transfer_in") and r[7] is not None), key=lambda r: (r[2], r[0]))
    partner = {r[0]: None for r in rows}
    for out in (r for r in rows if r[3] == "transfer_out"):
        for x in rows:
            if (x[3] == "transfer_in" and partner[x[0]] is None and (x[7], x[1], *x[5:7]) == (out[1], out[7], *out[5:7])
                    and dt.timedelta(0) <= x[2] - out[2] <= dt.timedelta(hours=hours)):
                partner[out[0]], partner[x[0]] = x[0], out[0]
                break
    return partner


def test_partners_equal_a_plain_search(spark):
    r, rows = random.Random(6), []
    # Pair 1-2 is busy all the time: often more payments wait than are received, at other times fewer. Times fall on full hours, so
    # many are equal or exactly a day apart.
    for i in range(900):
        kind = r.choice(["transfer_out", "transfer_in"])
        a, b = r.choice([(1, 2)] * 8 + [(1, 3), (2, 1), (3, 3)])
        account, other = (a, b) if kind == "transfer_out" else (b, a)
        hour = r.randrange(40 * 24)
        if (hour // 72 + (kind == "transfer_in")) % 2 and r.random() < 0.5:
            kind, account, other = "fee", 1, None
        rows.append((r.randrange(10**6) * 1000 + i, account, START + dt.timedelta(hours=hour), kind, r.choice(["posted"] * 9 + ["declined"]),
                     Decimal(r.choice([5, 5, 5, 7])), r.choice(["USD"] * 5 + ["EUR"]), other))
    want = plain_partners(rows)
    found = {x.txn_id: x for x in internal_transfer_reconciliation(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: x.partner_txn_id for k, x in found.items()} == want
    assert 100 < sum(p is not None for p in want.values()) < len(want) - 50
    for x in found.values():
        if x.partner_txn_id:
            gap = abs(x.ts - found[x.partner_txn_id].ts) // dt.timedelta(microseconds=1)
            assert x.gap_us == gap == found[x.partner_txn_id].gap_us
        else:
            assert x.gap_us is None
    assert internal_transfer_reconciliation(spark.createDataFrame([], SCHEMA)).count() == 0
