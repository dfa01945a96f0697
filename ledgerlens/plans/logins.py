"""Online-banking sign-in reports and account-takeover rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import is_debit
from ledgerlens.functions.time import US_PER_DAY, US_PER_HOUR, US_PER_MINUTE, epoch_us, utc_date
from ledgerlens.operators.intervals import band_join
from ledgerlens.operators.sequences import previous_row, running_sum
from ledgerlens.operators.windows import trailing_aggregate


def login_sessions(logins: DataFrame, gap_us: int = 30 * US_PER_MINUTE) -> DataFrame:
    """Sign-ins grouped into sessions split by more than ``gap`` of silence."""
    rows = logins.select("login_id", "customer_id", "ts", "device_id", "country_code", "success",
                         epoch_us("ts").alias("us"))
    prev = previous_row(rows, ["customer_id"], "us", "login_id", ["us"])
    starts = prev.withColumn("_start", F.when(
        F.col("prev_us").isNull() | (F.col("us") - F.col("prev_us") > gap_us), 1).otherwise(0))
    numbered = running_sum(starts, ["customer_id"], "us", "login_id", "_start", "session_no")
    return numbered.groupBy("customer_id", F.col("session_no").cast("int").alias("session_no")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_logins"), F.count_if(~F.col("success")).cast("long").alias("n_failed"),
        F.countDistinct("device_id").alias("n_devices"), F.countDistinct("country_code").alias("n_countries"))


def impossible_travel(logins: DataFrame, max_gap_us: int = 2 * US_PER_HOUR) -> DataFrame:
    """Consecutive successful sign-ins from different countries at most ``max_gap`` apart."""
    ok = logins.filter(F.col("success") & F.col("country_code").isNotNull()).select(
        "login_id", "customer_id", "ts", "country_code", epoch_us("ts").alias("us"))
    prev = previous_row(ok, ["customer_id"], "us", "login_id", ["us", "login_id", "country_code"])
    gap = F.col("us") - F.col("prev_us")
    return prev.filter(F.col("prev_login_id").isNotNull() & (F.col("prev_country_code") != F.col("country_code"))
                       & (gap <= max_gap_us)).select(
        "login_id", "customer_id", "ts", "country_code", "prev_login_id",
        F.col("prev_country_code").alias("prev_country"), (gap / float(US_PER_MINUTE)).alias("gap_minutes"))


def new_device_high_value(txns: DataFrame, accounts: DataFrame, logins: DataFrame,
                          min_amount: Decimal = Decimal("500"), lookback_us: int = 30 * US_PER_DAY) -> DataFrame:
    """Large online debits from a device the customer had not used in the lookback.

    A device's use is a sign-in of the customer or another transaction on the
    customer's accounts; the lookback is ``[ts - lookback, ts)``.
    """
    owners = accounts.select("account_id", "customer_id")
    t = txns.join(owners, "account_id", "inner")
    cand = (F.col("status") == "posted") & F.col("channel").isin("online", "mobile") & is_debit() & (
        F.col("amount") >= F.lit(min_amount))
    txn_rows = t.filter(F.col("device_id").isNotNull()).select(
        "txn_id", "customer_id", "account_id", "ts", "amount", "device_id", epoch_us("ts").alias("us"),
        cand.alias("_cand"), F.lit(True).alias("_use"))
    login_rows = logins.filter(F.col("device_id").isNotNull()).select(
        F.lit(None).cast("long").alias("txn_id"), "customer_id", F.lit(None).cast("long").alias("account_id"),
        "ts", F.lit(None).cast("decimal(18,2)").alias("amount"), "device_id", epoch_us("ts").alias("us"),
        F.lit(False).alias("_cand"), F.lit(True).alias("_use"))
    rows = txn_rows.unionByName(login_rows)
    seen = trailing_aggregate(rows, ["customer_id", "device_id"], "us", lookback_us, {"_seen": ("count", None)},
                              source=F.col("_use"), target=F.col("_cand"), include_current_instant=False)
    return seen.filter(F.col("_seen") == 0).select("txn_id", "customer_id", "account_id", "ts", "amount", "device_id")


def failed_logins_then_transfer(logins: DataFrame, txns: DataFrame, accounts: DataFrame, min_failed: int = 5,
                                fail_window_us: int = 3 * US_PER_HOUR, spend_window_us: int = 6 * US_PER_HOUR) -> DataFrame:
    """Payments out within ``spend_window`` after a successful sign-in preceded by
    ``min_failed`` or more failures in ``fail_window``; one row per (login, txn)."""
    rows = logins.select("login_id", "customer_id", "ts", "success", epoch_us("ts").alias("us"))
    counted = trailing_aggregate(rows, ["customer_id"], "us", fail_window_us, {"n_failed": ("count", None)},
                                 source=~F.col("success"), target=F.col("success"), include_current_instant=False)
    risky = counted.filter(F.col("n_failed") >= min_failed).select(
        "login_id", F.col("customer_id").alias("l_customer_id"), F.col("us").alias("l_us"), "n_failed")
    pays = txns.filter((F.col("status") == "posted") & F.col("txn_type").isin("transfer_out", "card_purchase"))
    pays = pays.join(accounts.select("account_id", "customer_id"), "account_id", "inner").select(
        "txn_id", "customer_id", "ts", "amount", epoch_us("ts").alias("us"))
    pairs = band_join(risky, pays, ["l_customer_id"], ["customer_id"], "l_us", "us", 0, spend_window_us)
    return pairs.select("login_id", "txn_id", "customer_id", F.col("n_failed").cast("long"), "ts", "amount")


def credential_stuffing_ips(logins: DataFrame, min_customers: int = 10) -> DataFrame:
    """Addresses failing sign-ins against ``min_customers`` or more customers in a UTC day."""
    failed = logins.filter(~F.col("success"))
    g = failed.groupBy("ip_address", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_failed"), F.countDistinct("customer_id").alias("n_customers"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return g.filter(F.col("n_customers") >= min_customers)


# Reference SQL (DuckDB) stating what the reports return; see tests/.
LOGIN_SESSIONS_SQL = """
WITH s AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                          THEN 1 ELSE 0 END AS start
           FROM logins WINDOW w AS (PARTITION BY customer_id ORDER BY ts, login_id)),
n AS (SELECT *, sum(start) OVER (PARTITION BY customer_id ORDER BY ts, login_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM s)
SELECT customer_id, CAST(session_no AS INTEGER) AS session_no, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS n_logins, count(*) FILTER (WHERE NOT success) AS n_failed,
       count(DISTINCT device_id) AS n_devices, count(DISTINCT country_code) AS n_countries
FROM n GROUP BY 1, 2
"""

IMPOSSIBLE_TRAVEL_SQL = """
WITH s AS (SELECT login_id, customer_id, ts, country_code, lag(login_id) OVER w AS prev_login_id,
                  lag(country_code) OVER w AS prev_country, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap
           FROM logins WHERE success AND country_code IS NOT NULL
           WINDOW w AS (PARTITION BY customer_id ORDER BY ts, login_id))
SELECT login_id, customer_id, ts, country_code, prev_login_id, prev_country, gap / 60000000.0 AS gap_minutes
FROM s WHERE prev_login_id IS NOT NULL AND prev_country <> country_code AND gap <= 7200000000
"""

CREDENTIAL_STUFFING_IPS_SQL = """
SELECT ip_address, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_failed,
       count(DISTINCT customer_id) AS n_customers, min(ts) AS first_ts, max(ts) AS last_ts
FROM logins WHERE NOT success GROUP BY 1, 2 HAVING count(DISTINCT customer_id) >= 10
"""
