"""Account balances rebuilt from opening amounts and the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import signed_amount
from ledgerlens.functions.time import utc_date
from ledgerlens.operators.rates import with_daily_rate
from ledgerlens.sources.canonical import CREDIT_TYPES_SQL, with_canonical

EXACT = "decimal(38,12)"


def _moves(txns: DataFrame, accounts: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Posted transactions with ``moved``, their signed amount in the account's currency.

    ``moved`` is null where a conversion lacks a rate. It is a decimal, so
    totals do not depend on the order rows are added in.
    """
    own = accounts.select("account_id", "balance_as_of", F.upper(F.trim("currency")).alias("_account_currency"))
    rows = txns.filter(F.col("status") == "posted").select(
        "account_id", "ts", "currency", signed_amount().alias("_signed"), utc_date("ts").alias("day")).join(own, "account_id")
    priced = with_daily_rate(with_daily_rate(rows, daily_rates, "currency", "day", "_from"),
                             daily_rates, "_account_currency", "day", "_to")
    converted = F.col("_signed").cast("double") * F.col("_from").cast("double") / F.col("_to").cast("double")
    return priced.select(
        "account_id", "ts", "day", "balance_as_of",
        F.when(F.col("currency") == F.col("_account_currency"), F.col("_signed").cast(EXACT))
        .otherwise(converted.cast(EXACT)).alias("moved"))


def account_balance_reconciliation(accounts: DataFrame, openings: DataFrame, txns: DataFrame, daily_rates: DataFrame,
                                   tolerance: float = 1.0) -> DataFrame:
    """Accounts whose stated balance is at least ``tolerance`` away from opening amounts plus posted transactions.

    Transactions count up to the instant the balance was taken.
    ``n_unconverted`` of them lack an exchange rate and are not in the sum.
    """
    opened = openings.distinct().groupBy("account_id").agg(F.sum(F.col("amount").cast(EXACT)).alias("_opened"))
    ledger = _moves(txns, accounts, daily_rates).filter(F.col("ts") <= F.col("balance_as_of")).groupBy("account_id").agg(
        F.sum("moved").alias("_moved"), F.count(F.lit(1)).alias("n_txns"), F.count_if(F.col("moved").isNull()).alias("n_unconverted"))
    nothing = F.lit(0).cast(EXACT)
    total = F.coalesce("_opened", nothing) + F.coalesce("_moved", nothing)
    drift = F.col("balance") - total
    return (accounts.filter(F.col("balance").isNotNull()).join(opened, "account_id", "left").join(ledger, "account_id", "left")
            .filter(F.abs(drift) >= F.lit(tolerance))
            .select("account_id", "currency", "balance", total.cast("double").alias("ledger_balance"),
                    drift.cast("double").alias("drift"), F.coalesce("n_txns", F.lit(0)).alias("n_txns"),
                    F.coalesce("n_unconverted", F.lit(0)).alias("n_unconverted")))


def average_daily_balances(accounts: DataFrame, openings: DataFrame, txns: DataFrame, daily_rates: DataFrame,
                           year: int = 2024) -> DataFrame:
    """Per account and month: mean, lowest and closing end-of-day balance, and days overdrawn.

    Movements are summed per account and day first, so an account has at most
    one row a day however busy it is. A balance then stands until the next
    day with a movement, and each such stretch counts with its length instead
    of being written out day by day.
    """
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    opened = openings.distinct().join(accounts.select("account_id"), "account_id", "left_semi").select(
        "account_id", F.greatest("booked_on", F.lit(first)).alias("day"), F.col("amount").cast(EXACT).alias("moved"))
    moved = _moves(txns, accounts, daily_rates).filter(
        (F.col("day") >= F.lit(first)) & F.col("moved").isNotNull()).select("account_id", "day", "moved")
    days = opened.unionByName(moved).filter(F.col("day") <= F.lit(last)).groupBy("account_id", "day").agg(F.sum("moved").alias("moved"))
    w = Window.partitionBy("account_id").orderBy("day")
    stretches = days.select(
        "account_id", "day",
        F.round(F.sum("moved").over(w), 2).alias("balance"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), F.lit(last)).alias("until"))
    months = F.sequence(F.trunc("day", "month").cast("date"), F.trunc("until", "month").cast("date"), F.expr("interval 1 month"))
    parts = stretches.select("*", F.explode(months).alias("month_start"))
    end = F.least("until", F.last_day("month_start"))
    parts = parts.select("account_id", "month_start", "balance", end.alias("end"),
                         (F.datediff(end, F.greatest("day", "month_start")) + 1).alias("n"))
    g = parts.groupBy("account_id", "month_start").agg(
        F.sum("n").alias("_n"),
        F.sum(F.col("balance").cast("decimal(28,2)") * F.col("n")).alias("_sum"),
        F.min("balance").alias("_min"),
        F.sum(F.when(F.col("balance") < 0, F.col("n")).otherwise(0)).alias("_over"),
        F.max_by("balance", "end").alias("_closing"))
    return g.select("account_id", "month_start", F.col("_n").cast("int").alias("n_days"),
                    (F.col("_sum").cast("double") / F.col("_n")).alias("avg_balance"), F.col("_min").cast("double").alias("min_balance"),
                    F.col("_over").cast("int").alias("n_days_overdrawn"), F.col("_closing").cast("double").alias("closing_balance"))


# Reference SQL (DuckDB) stating what the reports return; see tests/.
_MOVES_SQL = f"""
, own AS (SELECT *, upper(trim(currency)) AS ccy FROM accounts),
opened AS (SELECT DISTINCT * FROM opening_balances),
moves AS (
  SELECT p.account_id, p.ts, p.txn_day AS day, o.balance_as_of,
         CASE WHEN p.txn_type IN {CREDIT_TYPES_SQL} THEN 1 ELSE -1 END
         * CASE WHEN p.currency = o.ccy THEN CAST(p.amount AS DOUBLE)
                ELSE CAST(p.amount AS DOUBLE) * CAST(a.usd_per_unit AS DOUBLE) / CAST(b.usd_per_unit AS DOUBLE) END AS moved
  FROM posted p JOIN own o USING (account_id)
  LEFT JOIN fx_daily a ON a.currency = p.currency AND a.rate_date = p.txn_day
  LEFT JOIN fx_daily b ON b.currency = o.ccy AND b.rate_date = p.txn_day)
"""

ACCOUNT_BALANCE_RECONCILIATION_SQL = with_canonical(_MOVES_SQL + """
, o AS (SELECT account_id, sum(amount) AS opened FROM opened GROUP BY 1),
m AS (SELECT account_id, fsum(moved) AS moved, count(*) AS n_txns, count(*) FILTER (WHERE moved IS NULL) AS n_unconverted
      FROM moves WHERE ts <= balance_as_of GROUP BY 1),
r AS (SELECT account_id, currency, balance, coalesce(CAST(opened AS DOUBLE), 0) + coalesce(moved, 0) AS ledger_balance,
             coalesce(n_txns, 0) AS n_txns, coalesce(n_unconverted, 0) AS n_unconverted
      FROM accounts LEFT JOIN o USING (account_id) LEFT JOIN m USING (account_id) WHERE balance IS NOT NULL)
SELECT account_id, currency, balance, ledger_balance, CAST(balance AS DOUBLE) - ledger_balance AS drift, n_txns, n_unconverted
FROM r WHERE round(abs(CAST(balance AS DOUBLE) - ledger_balance), 6) >= 1
""")

AVERAGE_DAILY_BALANCES_SQL = with_canonical(_MOVES_SQL + """
, e AS (SELECT account_id, booked_on AS day, CAST(amount AS DOUBLE) AS moved FROM opened WHERE account_id IN (SELECT account_id FROM accounts)
        UNION ALL SELECT account_id, day, moved FROM moves WHERE moved IS NOT NULL AND year(day) = 2024),
d AS (SELECT account_id, greatest(day, DATE '2024-01-01') AS day, fsum(moved) AS moved FROM e GROUP BY 1, 2),
s AS (SELECT account_id, min(day) AS since FROM d GROUP BY 1),
b AS (SELECT s.account_id, cal.rate_date AS day,
             round(sum(coalesce(d.moved, 0)) OVER (PARTITION BY s.account_id ORDER BY cal.rate_date), 2) AS balance
      FROM s JOIN cal ON cal.rate_date >= s.since LEFT JOIN d ON d.account_id = s.account_id AND d.day = cal.rate_date)
SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month_start, CAST(count(*) AS INTEGER) AS n_days,
       avg(balance) AS avg_balance, min(balance) AS min_balance,
       CAST(count(*) FILTER (WHERE balance < 0) AS INTEGER) AS n_days_overdrawn, arg_max(balance, day) AS closing_balance
FROM b GROUP BY 1, 2
""")
