"""Period figures from stored daily summaries against exact ones, also after late rows."""

import os
from math import ceil

from pyspark.sql import functions as F

from ledgerlens.functions.money import usd_exact
from ledgerlens.functions.time import utc_date
from ledgerlens.operators.rates import with_daily_rate
from ledgerlens.plans.incremental import maintain_daily
from ledgerlens.plans.summaries import daily_summaries, period_kpis
from ledgerlens.sources.bank import Bank
from ledgerlens.sources.sinks import new_run, shared_dir


def test_periods_from_daily_summaries(spark, data_root):
    b = Bank(spark, os.path.join(data_root, "sf0.01"))
    root = new_run(f"{shared_dir(spark)}/summaries")

    def update(feed):
        return maintain_daily(spark, f"{root}/txns", f"{root}/days", feed, b.raw("accounts"),
                              lambda clean: daily_summaries(clean, b.fx_daily), days_per_batch=400)

    feed = b.raw("txns")
    late = F.col("ingested_at") >= F.lit("2024-12-20").cast("timestamp")
    update(feed.filter(~late))
    days = update(feed)
    assert days.count() == days.select("txn_date").distinct().count()
    found = {(x.period_type, x.period_start): x for x in period_kpis(days).collect()}

    posted = b.posted.select("account_id", "amount", "currency", utc_date("ts").alias("day"))
    exact = with_daily_rate(posted, b.fx_daily, "currency", "day", "rate").select(
        "account_id", "day", usd_exact("amount", "rate").cast("double").alias("usd")).filter("usd is not null").toPandas()
    periods = {}
    for r in exact.itertuples(index=False):
        for kind, month in (("month", r.day.month), ("quarter", (r.day.month - 1) // 3 * 3 + 1), ("year", 1)):
            periods.setdefault((kind, r.day.replace(month=month, day=1)), []).append((r.account_id, r.usd))
    assert found.keys() == periods.keys()
    for key, rows in periods.items():
        x, n, accounts = found[key], len(rows), len({a for a, _ in rows})
        assert x.n_txns == n and abs(x.approx_accounts - accounts) <= max(2, 0.05 * accounts)
        for p, value in ((0.5, x.p50_usd), (0.99, x.p99_usd)):
            at, off = ceil(p * n), 0.01 * n + 1
            assert sum(v < value for _, v in rows) <= at + off and sum(v <= value for _, v in rows) >= at - off
