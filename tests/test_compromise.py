"""Common points of purchase against all merchant sets of made-up cards."""

import datetime as dt
import random
from itertools import combinations
from math import comb

import pytest

from ledgerlens.plans.compromise import chance_of_at_least, common_point_of_purchase

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def exact(k, n, v, total):
    return sum(comb(v, i) * comb(total - v, n - i) for i in range(k, min(n, v) + 1)) / comb(total, n)


def test_chance_equals_exact_counting():
    for total, v in ((30, 7), (30, 0), (30, 30), (400, 12)):
        for n in range(1, total + 1, 7):
            for k in range(min(n, v) + 1):
                assert chance_of_at_least(k, n, v, total) == pytest.approx(exact(k, n, v, total), rel=1e-9, abs=1e-12)


def test_sets_equal_brute_force(spark):
    r = random.Random(8)
    rows, frauds = [], []
    for account in range(60):
        for _ in range(r.randrange(14)):
            merchant = r.choice([None, *range(5)])
            rows.append((len(rows), account, T0 + dt.timedelta(hours=r.randrange(20)), r.choice(["posted", "posted", "declined"]),
                         r.choice(["card_purchase"] * 5 + ["refund"]), merchant))
            if r.random() < 0.07:
                frauds.append((rows[-1][0], "fraud_confirmed"))
    schema = "txn_id long, account_id long, ts timestamp, status string, txn_type string, merchant_id long"
    txns = spark.createDataFrame(rows, schema)
    disputes = spark.createDataFrame([*frauds, *frauds[:2], (1, None), (2, "customer_liable")], "txn_id long, outcome string")
    cards = [x for x in rows if x[4] == "card_purchase"]
    confirmed = {i for i, _ in frauds}
    first = {}
    for i, account, ts, *_ in cards:
        if i in confirmed:
            first[account] = min(ts, first.get(account, ts))
    held = {}
    for _, account, ts, status, _, merchant in cards:
        if status == "posted" and merchant is not None and (account not in first or ts < first[account]):
            held.setdefault(account, set()).add(merchant)
    victims = held.keys() & first.keys()
    want = {}
    for k in (1, 2, 3):
        for s in combinations(range(5), k):
            having = {a for a, m in held.items() if m >= set(s)}
            n = len(having & victims)
            if n >= 2 and n * 100 >= 15 * len(victims):
                want[s] = (len(having), n, n / len(having) / (len(victims) / len(held)), exact(n, len(having), len(victims), len(held)))
    assert {len(s) for s in want} == {1, 2, 3}
    found = {tuple(x.merchant_ids): tuple(x)[1:] for x in common_point_of_purchase(txns, disputes, min_percent=15).collect()}
    assert found.keys() == want.keys()
    for s, values in want.items():
        assert found[s] == pytest.approx(values)
    assert common_point_of_purchase(txns.limit(0), disputes).count() == 0
