"""The stolen-money trace against a plain replay of made-up transactions in time order."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerlens.plans.stolen_money import stolen_money_trace

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
TXN = ("txn_id long, account_id long, ts timestamp, txn_type string, status string, amount decimal(18,2), currency string, "
       "counterparty_account_id long")


def replay(txns, accounts, frauds, rates):
    """Money waiting on accounts as a queue of (arrived, hop, fraud, cents)."""
    waiting, received, passed = defaultdict(list), defaultdict(int), defaultdict(int)
    for txn_id, account, ts, kind, status, amount, currency, other in sorted(txns, key=lambda t: (t[2], t[0])):
        if status != "posted" or kind not in ("card_purchase", "withdrawal", "transfer_out", "bill_payment", "fee") or currency not in rates:
            continue
        cents = int((amount * rates[currency]).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)
        to = other if kind == "transfer_out" and other in accounts else None
        moved = []
        if txn_id in frauds:
            moved = [(1, txn_id, cents)] if cents else []
        else:
            queue = waiting[account]
            while queue and cents:
                at, hop, fraud, left = queue[0]
                part = min(left, cents)
                cents -= part
                passed[fraud, hop, account] += part
                moved.append((hop + 1, fraud, part))
                queue[0] = (at, hop, fraud, left - part)
                if left == part:
                    queue.pop(0)
        for hop, fraud, part in moved:
            received[fraud, hop, to] += part
            if to is not None:
                waiting[to].append(((ts, txn_id), hop, fraud, part))
                waiting[to].sort()
    return {k: (v, passed[k], v - passed[k]) for k, v in received.items()}


@pytest.mark.parametrize("seed,n_accounts,n_txns", [(5, 4, 80), (3, 30, 300)])
def test_trace_equals_a_replay(spark, seed, n_accounts, n_txns):
    r = random.Random(seed)
    kinds = ["transfer_out"] * 6 + ["card_purchase", "fee", "deposit", "transfer_in"]
    txns = [(i, r.randrange(n_accounts), T0 + dt.timedelta(seconds=r.randrange(3000 * 3600)), r.choice(kinds),
             "posted" if r.random() < 0.95 else "declined", Decimal(r.randint(1, 20000)) / 100, r.choice(["USD", "EUR", "XXX"]),
             r.choice([None, 999, *range(n_accounts)])) for i in range(1, n_txns + 1)]
    disputes = [(i, r.choice(["fraud_confirmed", "fraud_confirmed", None])) for i in r.sample(range(1, n_txns + 1), n_txns // 8)]
    rates = {"USD": Decimal(1), "EUR": Decimal("1.08371234")}
    days = [(c, (T0 + dt.timedelta(days=d)).date(), v) for c, v in rates.items() for d in range(130)]
    found = stolen_money_trace(
        spark.createDataFrame(txns, TXN), spark.createDataFrame([(i,) for i in range(n_accounts)], "account_id long"),
        spark.createDataFrame(disputes + disputes[:3], "txn_id long, outcome string"),
        spark.createDataFrame(days, "currency string, rate_date date, usd_per_unit decimal(18,8)"))
    got = {(x.fraud_txn_id, x.hop, x.account_id): tuple(int(v * 100) for v in (x.received_usd, x.passed_on_usd, x.remaining_usd))
           for x in found.collect()}
    want = replay(txns, set(range(n_accounts)), {i for i, o in disputes if o}, rates)
    assert max(h for _, h, _ in want) > 2
    assert got == want
