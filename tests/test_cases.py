"""Investigation cases against a plain walk over flags made up for the test."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerlens.plans.cases import case_transactions, investigation_cases

UTC = dt.timezone.utc
START = dt.datetime(2024, 2, 1, tzinfo=UTC)
WEEK = dt.timedelta(days=7)


def test_cases_equal_a_plain_walk(spark):
    r = random.Random(8)
    # Accounts 0..8 belong to customers 0..2; account 9 has no customer id.
    accounts = [(a, a % 3 if a < 9 else None) for a in range(10)]
    txns, flags = [], []
    for i in range(150):
        ts = START + dt.timedelta(seconds=r.randrange(330 * 86400))
        txns.append((i, r.randrange(10), ts, Decimal(r.randint(100, 9999)) / 100, r.choice(["USD", "EUR", "XXX"])))
    # A gap of exactly seven days stays in the case; one more microsecond begins another.
    for i, after in enumerate([dt.timedelta(0), WEEK, 2 * WEEK + dt.timedelta(microseconds=1)]):
        txns.append((200 + i, 20, START + after, Decimal(1), "USD"))
    accounts.append((20, 20))
    for t in txns:
        flags += [(p, *t) for p in r.sample(["velocity", "round", "pass"], r.randint(1, 3)) for _ in range(r.choice([1, 1, 2]))]
    disputes = [(i, r.choice(["fraud_confirmed", "merchant_refund", None])) for i in r.sample(range(150), 15)] * 2 + [(999, None)]
    rates = [(c, (START + dt.timedelta(days=d)).date(), Decimal(v)) for c, v in (("USD", "1"), ("EUR", "1.5")) for d in range(335)]

    owner, want, last, number = dict(accounts), {}, {}, {}
    for txn_id, account, ts, amount, currency in sorted(txns, key=lambda t: (t[2], t[0])):
        c = owner[account]
        if c not in last or ts - last[c] > WEEK:
            number[c] = number.get(c, 0) + 1
        last[c] = ts
        want.setdefault((c, number[c]), []).append((txn_id, account, ts, amount, currency))

    members = case_transactions(
        spark.createDataFrame(flags, "pattern string, txn_id long, account_id long, ts timestamp, amount decimal(18,2), currency string"),
        spark.createDataFrame(accounts + accounts[:2], "account_id long, customer_id long"))
    assert sorted(x.txn_id for x in members.collect()) == sorted(t[0] for t in txns)
    found = investigation_cases(members, spark.createDataFrame(disputes, "txn_id long, outcome string"),
                                spark.createDataFrame(rates, "currency string, rate_date date, usd_per_unit decimal(18,8)")).collect()
    assert {(x.customer_id, x.case_no) for x in found} == set(want) and len(found) == len(want) > 20
    for x in found:
        own = want[x.customer_id, x.case_no]
        ids = {t[0] for t in own}
        outcomes = [o for i, o in disputes if i in ids]
        assert (x.n_txns, x.n_accounts) == (len(own), len({t[1] for t in own}))
        assert (x.first_ts.astimezone(UTC), x.last_ts.astimezone(UTC)) == (own[0][2], own[-1][2])
        assert x.patterns == sorted({f[0] for f in flags if f[1] in ids})
        assert x.flagged_usd == pytest.approx(sum(float(t[3]) * {"USD": 1, "EUR": 1.5, "XXX": 0}[t[4]] for t in own))
        assert x.state == ("confirmed" if "fraud_confirmed" in outcomes else "disputed" if outcomes else "new")
