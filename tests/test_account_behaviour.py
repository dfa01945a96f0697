"""Level shifts and unusual accounts against plain versions, on transactions made up for the tests."""

import datetime as dt
import math
import random
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from ledgerlens.plans.isolation import account_measures, grow_forest, unusual_accounts
from ledgerlens.plans.levels import level_cuts, spending_level_shifts

UTC = dt.timezone.utc
TXN = ("account_id long, ts timestamp, txn_type string, status string, amount decimal(18,2), currency string, "
       "merchant_id long, country_code string")


@pytest.fixture(scope="module")
def rates(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in range(366)]
    rows = [(c, d, Decimal(v)) for c, v in (("USD", "1"), ("EUR", "1.25")) for d in days]
    return spark.createDataFrame(rows, "currency string, rate_date date, usd_per_unit decimal(18,8)")


def best_split(y, shortest):
    """Every allowed split, cheapest first; ties by fewer, then later cuts."""
    n, v = len(y), np.var(y)
    splits = []
    for k in range(n // shortest):
        for cuts in combinations(range(n), k):
            parts = np.split(np.asarray(y), cuts)
            if min(map(len, parts)) >= shortest:
                splits.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * v * math.log(n) * k, cuts))
    least = min(t for t, _ in splits)
    return list(min((c for t, c in splits if t <= least * (1 + 1e-9) + 1e-12), key=lambda c: (len(c), [-x for x in c])))


def test_cuts_equal_the_best_of_all_splits():
    r = random.Random(4)
    found = 0
    for _ in range(300):
        n = r.randint(1, 17)
        levels = [r.choice([0, 0, 1, 5, 9]) for _ in range(4)]
        y = [levels[i * 4 // n] + r.choice([0, 0, 0.5, r.random()]) for i in range(n)]
        want = best_split(y, 3) if n >= 3 else []
        assert level_cuts(np.array(y, dtype=float), 3) == want, y
        found += len(want)
    assert found > 100
    assert level_cuts(np.full(200, 0.1), 28) == []
    # Both splits leave one stretch of equal values and one with a single other value: the later cut wins.
    assert level_cuts(np.array([0.0] * 5 + [9.0] * 5 + [0.0] * 5), 5) == [5, 10]


def test_a_lasting_change_in_spending_is_found(spark, rates):
    def at(day, hour=12):
        return dt.datetime(2024, 1, 1, hour, tzinfo=UTC) + dt.timedelta(days=day)

    rows = [(1, at(d), "card_purchase", "posted", Decimal(10 if d < 200 else 400), "EUR", 1, "DE") for d in range(100, 366)]
    rows += [(1, at(120), "deposit", "posted", Decimal(90000), "USD", None, None),
             (1, at(130), "fee", "declined", Decimal(90000), "USD", None, None),
             (1, at(140), "fee", "posted", Decimal(90000), "XXX", None, None),
             (1, at(-1), "fee", "posted", Decimal(7), "USD", None, None)]
    rows += [(2, at(d), "fee", "posted", Decimal(10), "USD", None, None) for d in range(366)]
    rows += [(3, at(360), "fee", "posted", Decimal(10), "USD", None, None)]
    found = spending_level_shifts(spark.createDataFrame(rows, TXN), rates).collect()
    assert [tuple(r) for r in found] == [(1, dt.date(2024, 7, 19), 12.5, 500.0)]
    assert spending_level_shifts(spark.createDataFrame([], TXN), rates).count() == 0


def plain_depth(x, point, depth, height, r):
    """Depth of ``point`` in a tree grown on the way."""
    varying = [m for m in range(x.shape[1]) if x[:, m].min() < x[:, m].max()]
    if depth == height or not varying:
        k = len(x)
        return depth + (2 * sum(1 / i for i in range(1, k)) - 2 * (k - 1) / k if k > 1 else 0)
    m = r.choice(varying)
    v = r.uniform(x[:, m].min(), x[:, m].max())
    return plain_depth(x[(x[:, m] < v) == (point[m] < v)], point, depth + 1, height, r)


def test_scores_equal_those_of_plain_trees():
    r, g = random.Random(3), np.random.default_rng(5)
    x = np.column_stack([g.normal(size=90), g.integers(0, 3, 90), np.zeros(90)])
    x[0] = [9, 2, 0]
    scores = grow_forest(x, trees=1500, drawn=40).score(x)
    c = 2 * sum(1 / i for i in range(1, 40)) - 2 * 39 / 40
    for i in (0, 1, 2, 3):
        depths = [plain_depth(x[r.sample(range(90), 40)], x[i], 0, 6, r) for _ in range(1500)]
        assert abs(scores[i] - 2 ** (-np.mean(depths) / c)) < 0.02
    assert scores.argmax() == 0
    other = grow_forest(x, trees=1000, drawn=40, seed=9).score(x)
    assert np.abs(other - scores).max() < 0.04


def test_measures_and_scores_of_accounts(spark, rates):
    r = random.Random(1)
    t = dt.datetime(2024, 5, 1, tzinfo=UTC)
    rows = [(a, t, r.choice(["card_purchase", "deposit"]), "posted", Decimal(r.randint(1, 90)), r.choice(["USD", "EUR", "XXX"]),
             r.choice([None, 1, 2]), r.choice([None, "DE", "FR"])) for a in range(60) for _ in range(r.randint(1, 9))]
    rows += [(99, t, "withdrawal", "posted", Decimal(50000), "USD", m, str(m)) for m in range(40)]
    rows += [(100, t, "deposit", "declined", Decimal(5), "USD", None, None)]
    txns = spark.createDataFrame(rows, TXN)
    found = {x.account_id: x for x in unusual_accounts(account_measures(txns, rates), trees=200).collect()}
    usd = {"USD": 1, "EUR": 1.25, "XXX": 0}
    assert set(found) == {*range(60), 99}
    for a, x in found.items():
        own = [y for y in rows if y[0] == a]
        assert x.n_txns == len(own)
        assert x.debit_usd == pytest.approx(sum(float(y[4]) * usd[y[5]] for y in own if y[2] != "deposit"))
        assert x.credit_usd == pytest.approx(sum(float(y[4]) * usd[y[5]] for y in own if y[2] == "deposit"))
        assert (x.n_merchants, x.n_countries) == tuple(len({y[i] for y in own} - {None}) for i in (6, 7))
    assert max(found.values(), key=lambda x: x.score).account_id == 99
    again = {x.account_id: x.score for x in unusual_accounts(account_measures(txns.repartition(5), rates), trees=200).collect()}
    assert again == {a: x.score for a, x in found.items()}
    assert [x.score for x in unusual_accounts(account_measures(txns.filter("account_id = 99"), rates)).collect()] == [None]
    assert unusual_accounts(account_measures(txns.limit(0), rates)).count() == 0
