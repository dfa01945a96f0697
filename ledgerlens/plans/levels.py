"""Lasting changes in how much an account spends each day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import is_debit, usd_exact
from ledgerlens.functions.time import utc_date
from ledgerlens.operators.rates import with_daily_rate

# Splits whose totals differ by less than this share count as equally good.
TIE = 1e-9


def level_cuts(y: np.ndarray, shortest: int) -> list[int]:
    """Starts of the later stretches when ``y`` is cut where its mean changes.

    The cuts minimise the squared deviations from each stretch's mean plus
    ``2 * v * ln(n)`` per cut, with ``v`` the variance of all ``n`` values. Each
    stretch has at least ``shortest`` values. Among equally good splits the one with the
    fewest cuts wins, then the one with the latest first cut, and so on.

    ``best[k][i]`` is the least cost of the values from ``i`` on with ``k`` cuts.
    """
    n = len(y)
    most = n // shortest - 1
    if most < 1:
        return []
    y = y - y.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (y, y * y))
    start, end = np.arange(n + 1)[:, None], np.arange(n + 1)
    length = end - start
    cost = squares - squares[:, None] - (sums - sums[:, None]) ** 2 / np.maximum(length, 1)
    cost = np.where(length >= shortest, np.maximum(cost, 0.0), np.inf)
    penalty = 2 * squares[n] / n * np.log(n)
    best = [cost[:, n]]
    for k in range(1, most + 1):
        # With k cuts to come, the first stretch must leave room for k more.
        starts, ends = n - shortest * (k + 1) + 1, n - shortest * k + 1
        ahead = np.full(n + 1, np.inf)
        ahead[:starts] = (cost[:starts, :ends] + best[-1][:ends]).min(axis=1) + penalty
        best.append(ahead)
    # The second term covers rounding where a series is constant.
    limit = min(b[0] for b in best) * (1 + TIE) + squares[n] * 1e-13 + 1e-20
    left = next(k for k, b in enumerate(best) if b[0] <= limit)
    cuts, at, spent = [], 0, 0.0
    while left:
        left -= 1
        totals = spent + cost[at] + penalty + best[left]
        cut = int(np.flatnonzero(totals <= limit)[-1])
        spent += cost[at, cut] + penalty
        cuts.append(cut)
        at = cut
    return cuts


def spending_level_shifts(txns: DataFrame, daily_rates: DataFrame, first: dt.date = dt.date(2024, 1, 1),
                          last: dt.date = dt.date(2024, 12, 31), shortest: int = 28) -> DataFrame:
    """Days on which an account's daily spending moved to a new level, with the mean before and after.

    A level lasts at least ``shortest`` days. Spending is compared as
    ``ln(1 + US dollars)``, so one large payment doesn't make a level. Days
    without payments count as zero, from the account's first payment in the period on.

    Payments are added up per account and day before accounts are gathered,
    so a group holds one number per day of the period, however busy the account.
    """
    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for account, days in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                days = days.values
                day = days.field("day").to_numpy()
                start = int(day.min())
                spend = np.zeros((last - first).days + 1 - start)
                spend[day - start] = days.field("usd").to_numpy()
                cuts = level_cuts(np.log1p(spend), shortest)
                means = [float(part.mean()) for part in np.split(spend, cuts)]
                rows += [(account, first + dt.timedelta(days=start + c), before, after)
                         for c, before, after in zip(cuts, means, means[1:], strict=False)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                 names=["account_id", "shift_on", "mean_before_usd", "mean_after_usd"])

    paid = txns.filter((F.col("status") == "posted") & is_debit()).select(
        "account_id", "amount", "currency", utc_date("ts").alias("on")).filter(F.col("on").between(first, last))
    priced = with_daily_rate(paid, daily_rates, "currency", F.col("on"), "rate")
    daily = priced.groupBy("account_id", "on").agg(F.sum(usd_exact("amount", "rate")).cast("double").alias("usd"))
    series = daily.groupBy("account_id").agg(F.collect_list(F.struct(
        F.datediff("on", F.lit(first)).alias("day"), F.coalesce("usd", F.lit(0.0)).alias("usd"))).alias("days"))
    return series.mapInArrow(shifts, "account_id long, shift_on date, mean_before_usd double, mean_after_usd double")
