"""Financial anomalies and data-quality views of the transaction feed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import is_debit, ratio, usd_exact
from ledgerlens.functions.text import counterparty_key
from ledgerlens.functions.time import (
    US_PER_DAY, US_PER_HOUR, epoch_us, iso_weekday, utc_date, utc_hour, utc_month_start,
)
from ledgerlens.operators.rates import with_daily_rate
from ledgerlens.operators.sequences import previous_row
from ledgerlens.operators.sizing import broadcast_if_small
from ledgerlens.sources.canonical import DEBIT_TYPES_SQL, with_canonical



def _posted():
    return F.col("status") == "posted"


def amount_zscore_outliers(txns: DataFrame, z: float = 3.0) -> DataFrame:
    """Posted transactions more than ``z`` sample deviations from their account-currency mean.

    Mean and deviation come from a grouped aggregate (combined map-side), then
    are joined back; no window holds a whole busy account in one task.
    """
    posted = txns.filter(_posted()).select("txn_id", "account_id", "ts", "amount", "currency")
    stats = posted.groupBy("account_id", "currency").agg(
        F.avg(F.col("amount").cast("double")).alias("_mean"),
        F.stddev_samp(F.col("amount").cast("double")).alias("_sd"),
    ).filter(F.col("_sd") > 0)
    # The statistics grow with the number of accounts; adaptive execution
    # broadcasts them at run time when they prove small and splits the busy
    # account's partition of a shuffle join otherwise.
    j = posted.join(stats, ["account_id", "currency"], "inner")
    score = (F.col("amount").cast("double") - F.col("_mean")) / F.col("_sd")
    return j.select("txn_id", "account_id", "ts", "amount", "currency", score.alias("zscore")).filter(
        F.abs(F.col("zscore")) > z)


def amount_iqr_outliers(txns: DataFrame, k: float = 1.5) -> DataFrame:
    """Posted transactions outside ``[Q1 - k IQR, Q3 + k IQR]`` of their type and currency.

    Quartiles are exact, linearly interpolated, computed on integer cents;
    ``percentile`` keeps one counter per distinct amount of a group and
    merges them map-side, so a huge group costs memory only per distinct cent.
    """
    posted = txns.filter(_posted()).select("txn_id", "account_id", "ts", "txn_type", "amount", "currency")
    cents = (F.col("amount") * 100).cast("long")
    q = posted.groupBy("txn_type", "currency").agg(
        (F.percentile(cents, 0.25) / 100.0).alias("_q1"), (F.percentile(cents, 0.75) / 100.0).alias("_q3"))
    fences = q.select("txn_type", "currency",
                      (F.col("_q1") - k * (F.col("_q3") - F.col("_q1"))).alias("lower_fence"),
                      (F.col("_q3") + k * (F.col("_q3") - F.col("_q1"))).alias("upper_fence"))
    # One row per (type, currency); adaptive execution broadcasts it at run time.
    j = posted.join(fences, ["txn_type", "currency"], "inner")
    a = F.col("amount").cast("double")
    return j.filter((a < F.col("lower_fence")) | (a > F.col("upper_fence"))).select(
        "txn_id", "account_id", "ts", "txn_type", "amount", "currency", "lower_fence", "upper_fence")


def daily_spend(txns: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Posted debit spend per account and UTC day, exact decimal US dollars."""
    debits = txns.filter(_posted() & is_debit()).select("account_id", "amount", "currency", utc_date("ts").alias("day"))
    priced = with_daily_rate(debits, daily_rates, "currency", "day", "_rate")
    return priced.groupBy("account_id", "day").agg(F.sum(usd_exact("amount", "_rate")).alias("spend"))


def daily_spend_spikes(txns: DataFrame, daily_rates: DataFrame, lookback_days: int = 7,
                       min_days: int = 3, factor: int = 3) -> DataFrame:
    """Account-days spending more than ``factor`` times the mean of the account's
    spending days in the preceding ``lookback_days`` (at least ``min_days`` of them).

    The window runs over one row per account-day, so even the busiest account
    has at most one row per calendar day in it. The comparison is done on
    exact sums: spend * n_priced > factor * prior_sum.
    """
    days = daily_spend(txns, daily_rates)
    w = Window.partitionBy("account_id").orderBy(F.unix_date("day")).rangeBetween(-lookback_days, -1)
    d = days.select("account_id", "day", "spend",
                    F.count(F.lit(1)).over(w).alias("n_prior_days"),
                    F.count("spend").over(w).alias("_n_priced"),
                    F.sum("spend").over(w).alias("_prior_sum"))
    spike = (F.col("n_prior_days") >= min_days) & (F.col("_n_priced") > 0) & (
        F.col("spend") * F.col("_n_priced") > F.lit(factor) * F.col("_prior_sum"))
    return d.filter(spike).select(
        "account_id", "day", F.col("spend").cast("double").alias("spend_usd"),
        ratio("_prior_sum", "_n_priced").alias("baseline_usd"), "n_prior_days")


def dormant_reactivations(txns: DataFrame, idle_us: int = 60 * US_PER_DAY,
                          min_amount: Decimal = Decimal("1000")) -> DataFrame:
    """Posted transactions of at least ``min_amount`` ending ``idle`` or more of silence."""
    rows = txns.filter(_posted()).select("txn_id", "account_id", "ts", "txn_type", "amount", epoch_us("ts").alias("us"))
    prev = previous_row(rows, ["account_id"], "us", "txn_id", ["us"])
    gap = F.col("us") - F.col("prev_us")
    return prev.filter(F.col("prev_us").isNotNull() & (gap >= idle_us) & (F.col("amount") >= F.lit(min_amount))).select(
        "txn_id", "account_id", "ts", "txn_type", "amount", gap.alias("gap_us"))


def overdrawn_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts not closed whose balance is below minus their overdraft or credit limit."""
    limit = F.coalesce(F.col("overdraft_limit"), F.lit(Decimal("0.00")))
    live = accounts.filter(~F.col("status").eqNullSafe("closed") & F.col("balance").isNotNull()
                           & (F.col("balance") < -limit))
    return live.select("account_id", "customer_id", "account_type", "status", "currency", "balance",
                       "overdraft_limit", (-limit - F.col("balance")).cast("decimal(19,2)").alias("shortfall"))


def late_arrival_report(raw_txns: DataFrame, late_us: int = 24 * US_PER_HOUR) -> DataFrame:
    """Per UTC day of ts: feed rows, rows over a day late, rows ingested before ts."""
    rows = raw_txns.distinct()
    lag = epoch_us("ingested_at") - epoch_us("ts")
    g = rows.groupBy(utc_date("ts").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lag > late_us).alias("n_late"),
        F.count_if(F.col("ingested_at") < F.col("ts")).alias("n_early"),
        F.max(lag).alias("max_lag_us"),
    )
    return g.select("txn_date", "n_rows", F.col("n_late").cast("long"), F.col("n_early").cast("long"),
                    "max_lag_us", ratio("n_late", "n_rows").alias("late_share"))


def pending_to_posted_latency(raw_txns: DataFrame) -> DataFrame:
    """Per channel of the posted row: pending-to-posted pairs, latency and amount changes."""
    rows = raw_txns.select("txn_id", "status", "ingested_at", "amount", "channel").distinct()
    pend = rows.filter(F.col("status") == "pending").select(
        "txn_id", F.col("ingested_at").alias("_p_at"), F.col("amount").alias("_p_amount"))
    post = rows.filter(F.col("status") == "posted").select("txn_id", "ingested_at", "amount", "channel")
    j = post.join(pend, "txn_id", "inner")
    hours = (epoch_us("ingested_at") - epoch_us("_p_at")) / float(US_PER_HOUR)
    changed = F.coalesce(F.col("amount") != F.col("_p_amount"), F.lit(True))
    return j.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.avg(hours).alias("avg_latency_hours"),
        F.max(hours).alias("max_latency_hours"),
        F.count_if(changed).cast("long").alias("n_amount_changed"),
    )


def _with_category(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    cats = broadcast_if_small(merchants.select(F.col("merchant_id").alias("_mid"), "category").dropDuplicates(["_mid"]))
    return txns.join(cats, txns["merchant_id"] == cats["_mid"], "left").drop("_mid")


def reversal_rate(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """Share of posted or reversed card purchases that were reversed, per category and month."""
    cards = txns.filter((F.col("txn_type") == "card_purchase") & F.col("status").isin("posted", "reversed"))
    j = _with_category(cards.select("merchant_id", "status", "ts"), merchants)
    g = j.groupBy("category", utc_month_start("ts").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_txns"), F.count_if(F.col("status") == "reversed").cast("long").alias("n_reversed"))
    return g.withColumn("reversal_rate", ratio("n_reversed", "n_txns"))


def hourly_activity_heatmap(txns: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Posted transactions and US-dollar value by ISO weekday and UTC hour."""
    posted = txns.filter(_posted()).select("ts", "amount", "currency", utc_date("ts").alias("_day"))
    priced = with_daily_rate(posted, daily_rates, "currency", "_day", "_rate")
    return priced.groupBy(iso_weekday("_day").alias("weekday"), utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_txns"), F.sum(usd_exact("amount", "_rate")).cast("double").alias("total_usd"))


def counterparty_concentration(txns: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Per account: distinct payees, outgoing US dollars and the largest payee's share."""
    debits = txns.filter(_posted() & is_debit()).select(
        "account_id", "amount", "currency", "ts", counterparty_key().alias("key")).filter(F.col("key").isNotNull())
    priced = with_daily_rate(debits, daily_rates, "currency", utc_date("ts"), "_rate")
    per_key = priced.groupBy("account_id", "key").agg(F.sum(usd_exact("amount", "_rate")).alias("v"))
    # Largest value first, nulls last, ties to the smaller key.
    order = F.struct(F.col("v").isNull(), -F.col("v"), F.col("key"))
    g = per_key.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_counterparties"),
        F.sum("v").alias("_total"),
        F.min_by("key", order).alias("top_counterparty"),
        F.min_by("v", order).alias("_top"),
    )
    return g.select("account_id", "n_counterparties", F.col("_total").cast("double").alias("total_usd"),
                    "top_counterparty", F.col("_top").cast("double").alias("top_usd"),
                    ratio("_top", "_total").alias("top_share"))


def benford_first_digit(txns: DataFrame) -> DataFrame:
    """First significant digits of posted amounts per type against Benford's law."""
    digit = F.regexp_extract(F.col("amount").cast("string"), "[1-9]", 0)
    posted = txns.filter(_posted()).select("txn_type", digit.alias("_d")).filter(F.col("_d") != "")
    g = posted.groupBy("txn_type", F.col("_d").cast("int").alias("digit")).agg(F.count(F.lit(1)).alias("n_txns"))
    per_type = Window.partitionBy("txn_type")
    share = F.col("n_txns") / F.sum("n_txns").over(per_type)
    expected = F.log10(F.lit(1.0) + F.lit(1.0) / F.col("digit"))
    return g.select("txn_type", "digit", "n_txns", share.alias("share"), expected.alias("expected"),
                    (share - expected).alias("deviation"))


# Reference SQL (DuckDB) stating what the reports return; see tests/.
AMOUNT_ZSCORE_OUTLIERS_SQL = with_canonical("""
, s AS (SELECT txn_id, account_id, ts, amount, currency,
               avg(CAST(amount AS DOUBLE)) OVER g AS m, stddev_samp(CAST(amount AS DOUBLE)) OVER g AS sd
        FROM posted WINDOW g AS (PARTITION BY account_id, currency))
SELECT txn_id, account_id, ts, amount, currency, (CAST(amount AS DOUBLE) - m) / sd AS zscore
FROM s WHERE sd > 0 AND abs((CAST(amount AS DOUBLE) - m) / sd) > 3
""")

AMOUNT_IQR_OUTLIERS_SQL = with_canonical("""
, q AS (SELECT txn_type, currency, quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q1,
               quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q3 FROM posted GROUP BY ALL),
f AS (SELECT txn_type, currency, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT p.txn_id, p.account_id, p.ts, p.txn_type, p.amount, p.currency, f.lower_fence, f.upper_fence
FROM posted p JOIN f USING (txn_type, currency)
WHERE CAST(p.amount AS DOUBLE) < f.lower_fence OR CAST(p.amount AS DOUBLE) > f.upper_fence
""")

DAILY_SPEND_SPIKES_SQL = with_canonical(f"""
, d AS (SELECT account_id, txn_day AS day, sum(usd) AS spend FROM posted_usd
        WHERE txn_type IN {DEBIT_TYPES_SQL} GROUP BY ALL),
w AS (SELECT d.*, count(*) OVER r AS n_prior_days, avg(spend) OVER r AS baseline
      FROM d WINDOW r AS (PARTITION BY account_id ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING
                          AND INTERVAL 1 DAY PRECEDING))
SELECT account_id, day, CAST(spend AS DOUBLE) AS spend_usd, CAST(baseline AS DOUBLE) AS baseline_usd, n_prior_days
FROM w WHERE n_prior_days >= 3 AND spend > 3 * baseline
""")

DORMANT_REACTIVATIONS_SQL = with_canonical("""
, s AS (SELECT txn_id, account_id, ts, txn_type, amount,
               epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY account_id ORDER BY ts, txn_id) AS gap_us
        FROM posted)
SELECT * FROM s WHERE gap_us >= 60 * 86400000000 AND amount >= 1000
""")

OVERDRAWN_ACCOUNTS_SQL = with_canonical("""
SELECT account_id, customer_id, account_type, status, currency, balance, overdraft_limit,
       CAST(-coalesce(overdraft_limit, 0) - balance AS DECIMAL(19,2)) AS shortfall
FROM accounts_loaded
WHERE status <> 'closed' AND balance IS NOT NULL AND balance < -coalesce(overdraft_limit, 0)
""")

LATE_ARRIVAL_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM txns)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS txn_date, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 86400000000) AS n_late,
       count(*) FILTER (WHERE ingested_at < ts) AS n_early,
       max(epoch_us(ingested_at) - epoch_us(ts)) AS max_lag_us,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 86400000000) AS DOUBLE) / count(*) AS late_share
FROM t GROUP BY 1
"""

HOURLY_ACTIVITY_HEATMAP_SQL = with_canonical("""
SELECT CAST(isodow(txn_day) AS INTEGER) AS weekday, CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS n_txns, CAST(sum(usd) AS DOUBLE) AS total_usd
FROM posted_usd GROUP BY 1, 2
""")

BENFORD_FIRST_DIGIT_SQL = with_canonical("""
, d AS (SELECT txn_type, CAST(regexp_extract(CAST(amount AS VARCHAR), '[1-9]') AS INTEGER) AS digit FROM posted),
g AS (SELECT txn_type, digit, count(*) AS n_txns FROM d GROUP BY ALL)
SELECT txn_type, digit, n_txns, n_txns / sum(n_txns) OVER (PARTITION BY txn_type) AS share,
       log10(1 + 1 / digit) AS expected, n_txns / sum(n_txns) OVER (PARTITION BY txn_type) - log10(1 + 1 / digit) AS deviation
FROM g
""")
