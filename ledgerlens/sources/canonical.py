"""Canonical tables: the raw feeds cleaned, validated and converted to US dollars.

Each loader is a pure function of DataFrames that returns the clean table
and, where rows can be rejected, a quarantine holding the rejected rows with
a ``reason``. ``ledgerlens.sources.sinks`` writes both.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import STATUS_ORDER, TXN_TYPES, status_rank
from ledgerlens.functions.text import casefold, clean_email, clean_name, phone_digits
from ledgerlens.functions.time import utc_date
from ledgerlens.operators.dedup import latest_per_key
from ledgerlens.operators.rates import with_rate_on
from ledgerlens.operators.sizing import broadcast_if_small

# Reporting year of the bank's books and the valuation date of snapshots.
YEAR_START = dt.date(2024, 1, 1)
YEAR_END = dt.date(2024, 12, 31)

# The transactions of one account are checked in this many parts.
ACCOUNT_PARTS = 8

TXN_COLUMNS = (
    "txn_id", "account_id", "ts", "ingested_at", "txn_type", "status", "amount",
    "currency", "channel", "merchant_id", "counterparty_account_id",
    "counterparty_name", "description", "device_id", "ip_address",
    "country_code", "reference",
)


class Loaded(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame


# ---------------------------------------------------------------- fx rates

def load_fx_rates(fx_rates: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    """One US-dollar rate per currency and calendar day in ``[start, end]``.

    Gaps (weekends, holidays, missing days) carry the last published rate
    forward; ``is_carried`` tells carried days from published ones. US dollars
    are added with rate 1. A day before a currency's first rate has a null rate.
    """
    rates = (fx_rates.filter(F.col("rate_date") <= F.lit(end))
             .filter(F.col("currency") != "USD")
             .select("currency", "rate_date", "usd_per_unit")
             .dropDuplicates(["currency", "rate_date"]))
    days = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
    grid = rates.select("currency").distinct().select("currency", days.alias("rate_date"))
    merged = grid.select(
        "currency", "rate_date", F.lit(None).cast("decimal(18,8)").alias("usd_per_unit"), F.lit(1).alias("_grid")
    ).unionByName(rates.withColumn("_grid", F.lit(0)))
    w = (Window.partitionBy("currency").orderBy("rate_date", "_grid")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    exact = Window.partitionBy("currency", "rate_date")
    filled = merged.select(
        "currency", "rate_date", "_grid",
        F.last("usd_per_unit", ignorenulls=True).over(w).alias("usd_per_unit"),
        (F.min("_grid").over(exact) == 1).alias("is_carried"),
    ).filter(F.col("_grid") == 1).drop("_grid")
    spark = fx_rates.sparkSession
    usd = spark.range(1).select(
        F.lit("USD").alias("currency"),
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("rate_date"),
        F.lit(1).cast("decimal(18,8)").alias("usd_per_unit"),
        F.lit(False).alias("is_carried"),
    )
    return filled.unionByName(usd)


# ---------------------------------------------------------------- customers

def normalise_customers(customers: DataFrame) -> DataFrame:
    """Customer rows with cleaned name, name key, email and phone."""
    name = clean_name("full_name")
    return customers.select(
        "customer_id",
        name.alias("full_name_clean"),
        casefold(name).alias("name_key"),
        clean_email("email").alias("email_clean"),
        phone_digits("phone").alias("phone_digits"),
        "date_of_birth", "segment", "country_code", "city", "home_branch_id",
        "kyc_status", "risk_rating", "created_at",
    )


def load_customers(customers: DataFrame, branches: DataFrame) -> Loaded:
    """Normalised customer master; unknown home branches are quarantined."""
    norm = normalise_customers(customers)
    branch_ids = broadcast_if_small(branches.select(F.col("branch_id").alias("_bid")).distinct())
    flagged = norm.join(branch_ids, norm["home_branch_id"] == branch_ids["_bid"], "left")
    bad = F.col("home_branch_id").isNotNull() & F.col("_bid").isNull()
    clean = flagged.filter(~bad).drop("_bid")
    quarantine = flagged.filter(bad).drop("_bid").withColumn("reason", F.lit("unknown_branch"))
    return Loaded(clean, quarantine)


# ---------------------------------------------------------------- accounts

def load_accounts(accounts: DataFrame, customers: DataFrame, daily_rates: DataFrame) -> Loaded:
    """Accounts of known customers, with the balance in US dollars at year end."""
    known = customers.select("customer_id")
    clean = accounts.join(known, "customer_id", "left_semi")
    clean = with_rate_on(clean, daily_rates, "currency", YEAR_END, "_rate")
    clean = clean.withColumn("balance_usd", (F.col("balance") * F.col("_rate")).cast("double")).drop("_rate")
    clean = clean.select(*accounts.columns, "balance_usd")
    quarantine = accounts.join(known, "customer_id", "left_anti").withColumn("reason", F.lit("unknown_customer"))
    return Loaded(clean, quarantine.select(*accounts.columns, "reason"))


# ---------------------------------------------------------------- loans

def load_loans(loans: DataFrame, customers: DataFrame, daily_rates: DataFrame) -> Loaded:
    """Loans with a usable principal and a known borrower, in US dollars."""
    known = customers.select(F.col("customer_id").alias("_cid")).distinct()
    flagged = loans.join(known, loans["customer_id"] == known["_cid"], "left")
    reason = (F.when(F.col("principal").isNull() | (F.col("principal") <= 0), F.lit("bad_principal"))
              .when(F.col("_cid").isNull(), F.lit("unknown_customer")))
    flagged = flagged.withColumn("reason", reason).drop("_cid")
    clean = flagged.filter(F.col("reason").isNull()).drop("reason")
    clean = with_rate_on(clean, daily_rates, "currency", YEAR_END, "_rate")
    clean = clean.select(
        *loans.columns,
        (F.col("principal") * F.col("_rate")).cast("double").alias("principal_usd"),
        F.col("status").isin("default", "written_off").alias("is_defaulted"),
    )
    quarantine = flagged.filter(F.col("reason").isNotNull()).select(*loans.columns, "reason")
    return Loaded(clean, quarantine)


# ---------------------------------------------------------------- loan payments

def load_loan_payments(payments: DataFrame, loans: DataFrame) -> Loaded:
    """Installments once each, of known loans, with lateness and a state."""
    once = payments.distinct()
    known = loans.select("loan_id")
    clean = once.join(known, "loan_id", "left_semi")
    paid_date = utc_date("paid_at")
    days_late = F.datediff(paid_date, F.col("due_date"))
    state = (F.when(F.col("paid_at").isNull(), F.lit("unpaid"))
             .when(F.col("amount_paid") < F.col("amount_due"), F.lit("partial"))
             .when(days_late > 0, F.lit("late"))
             .otherwise(F.lit("on_time")))
    clean = clean.select(
        *payments.columns,
        paid_date.alias("paid_date"),
        days_late.cast("int").alias("days_late"),
        state.alias("state"),
    )
    quarantine = once.join(known, "loan_id", "left_anti").select(*payments.columns).withColumn(
        "reason", F.lit("unknown_loan"))
    return Loaded(clean, quarantine)


# ---------------------------------------------------------------- transactions

def normalise_txns(txns: DataFrame) -> DataFrame:
    """Type trimmed and lower-cased, currency trimmed and upper-cased."""
    return txns.withColumn("txn_type", F.lower(F.trim("txn_type"))).withColumn(
        "currency", F.upper(F.trim("currency")))


def current_versions(txns: DataFrame) -> DataFrame:
    """The current version of every transaction: latest ``ingested_at``,
    then the later status in the order pending, posted, declined, reversed."""
    norm = normalise_txns(txns)
    return latest_per_key(
        norm, ["txn_id"],
        [F.col("ingested_at").desc(), status_rank("status").desc(), F.col("amount").desc_nulls_last()],
        few=True,
    ).select(*[c for c in TXN_COLUMNS if c in txns.columns])


def txn_reason(known_account: str = "_known") -> F.Column:
    """First failed check of a current version, null when it is valid."""
    return (F.when(F.col("amount").isNull(), F.lit("null_amount"))
            .when(F.col("amount") <= 0, F.lit("non_positive_amount"))
            .when(~F.col("txn_type").isin(*TXN_TYPES) | F.col("txn_type").isNull(), F.lit("bad_type"))
            .when(~F.col(known_account), F.lit("unknown_account")))


def validate_txns(current: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current versions with a ``reason`` column (null when valid).

    The account check is a left join on ``account_id`` and a part of the
    transactions, so the rows of a settlement account that carries a large share
    of the ledger are dealt over many tasks, here and in the steps that follow.
    """
    ids = accounts.select(F.col("account_id").alias("_aid"), F.explode(F.sequence(F.lit(0), F.lit(ACCOUNT_PARTS - 1))).alias("_apart"))
    # Spark's size estimate leaves out the copies for each part, so the ids must not be broadcast.
    # A task holds its share of the ids in memory and never has to sort its transactions.
    ids = ids.distinct().withColumn("_known", F.lit(True)).hint("shuffle_hash")
    dealt = current.withColumn("_part", F.pmod(F.xxhash64("txn_id"), F.lit(ACCOUNT_PARTS)).cast("int"))
    joined = dealt.join(ids, (dealt["account_id"] == ids["_aid"]) & (dealt["_part"] == ids["_apart"]), "left")
    return joined.withColumn("_known", F.coalesce(F.col("_known"), F.lit(False))).withColumn(
        "reason", txn_reason()).drop("_aid", "_apart", "_part", "_known")


def load_txns(txns: DataFrame, accounts: DataFrame) -> Loaded:
    """Clean transactions (one valid current version per ``txn_id``) and the quarantine."""
    checked = validate_txns(current_versions(txns), accounts)
    clean = checked.filter(F.col("reason").isNull()).drop("reason")
    quarantine = checked.filter(F.col("reason").isNotNull())
    return Loaded(clean, quarantine)


__all__ = [
    "Loaded", "STATUS_ORDER", "TXN_COLUMNS", "YEAR_END", "YEAR_START",
    "current_versions", "load_accounts", "load_customers", "load_fx_rates",
    "load_loan_payments", "load_loans", "load_txns", "normalise_customers",
    "normalise_txns", "validate_txns",
]


# Reference SQL (DuckDB dialect) for the canonical tables, used as the shared
# prefix of each report's reference query. Views named after the raw tables
# must exist; every canonical table is a common table expression.
CANONICAL_SQL = """
fx_raw AS (
  SELECT DISTINCT currency, rate_date, usd_per_unit FROM fx_rates
  WHERE currency <> 'USD' AND rate_date <= DATE '2024-12-31'),
cal AS (
  SELECT CAST(d AS DATE) AS rate_date
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d)),
fx_grid AS (SELECT c.currency, cal.rate_date FROM (SELECT DISTINCT currency FROM fx_raw) c CROSS JOIN cal),
fx_daily AS (
  SELECT g.currency, g.rate_date, r.usd_per_unit, (e.currency IS NULL) AS is_carried
  FROM fx_grid g
  ASOF LEFT JOIN fx_raw r ON g.currency = r.currency AND g.rate_date >= r.rate_date
  LEFT JOIN fx_raw e ON e.currency = g.currency AND e.rate_date = g.rate_date
  UNION ALL SELECT 'USD', rate_date, CAST(1 AS DECIMAL(18,8)), false FROM cal),
txn_norm AS (
  SELECT txn_id, account_id, ts, ingested_at, lower(trim(txn_type)) AS txn_type, status, amount,
         upper(trim(currency)) AS currency, channel, merchant_id, counterparty_account_id, counterparty_name,
         description, device_id, ip_address, country_code, reference
  FROM txns),
txn_cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC,
      CASE status WHEN 'pending' THEN 0 WHEN 'posted' THEN 1 WHEN 'declined' THEN 2 WHEN 'reversed' THEN 3 ELSE -1 END DESC,
      amount DESC NULLS LAST) AS rn
    FROM txn_norm) WHERE rn = 1),
clean_txns AS (
  SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS txn_day FROM txn_cur
  WHERE amount IS NOT NULL AND amount > 0
    AND txn_type IN ('card_purchase','withdrawal','deposit','transfer_out','transfer_in','bill_payment','fee','interest','refund')
    AND account_id IN (SELECT account_id FROM accounts)),
posted AS (SELECT * FROM clean_txns WHERE status = 'posted'),
posted_usd AS (
  SELECT p.*, p.amount * r.usd_per_unit AS usd
  FROM posted p LEFT JOIN fx_daily r ON r.currency = p.currency AND r.rate_date = p.txn_day),
customers_norm AS (
  SELECT *, trim(regexp_replace(nfc_normalize(full_name), '\\s+', ' ', 'g')) AS full_name_clean FROM customers),
accounts_loaded AS (
  SELECT a.*, CAST(a.balance * r.usd_per_unit AS DOUBLE) AS balance_usd
  FROM accounts a LEFT JOIN fx_daily r ON r.currency = a.currency AND r.rate_date = DATE '2024-12-31'
  WHERE a.customer_id IN (SELECT customer_id FROM customers)),
loans_loaded AS (
  SELECT l.*, CAST(l.principal * r.usd_per_unit AS DOUBLE) AS principal_usd,
         l.status IN ('default', 'written_off') AS is_defaulted
  FROM loans l LEFT JOIN fx_daily r ON r.currency = l.currency AND r.rate_date = DATE '2024-12-31'
  WHERE l.principal IS NOT NULL AND l.principal > 0 AND l.customer_id IN (SELECT customer_id FROM customers))
"""

DEBIT_TYPES_SQL = "('card_purchase','withdrawal','transfer_out','bill_payment','fee')"
CREDIT_TYPES_SQL = "('deposit','transfer_in','interest','refund')"


def with_canonical(body: str) -> str:
    """A full reference query: the canonical CTEs followed by ``body``
    (more CTEs starting with a comma, or the final SELECT)."""
    return "WITH " + CANONICAL_SQL + body


LOAD_FX_RATES_SQL = with_canonical("SELECT currency, rate_date, usd_per_unit, is_carried FROM fx_daily")

LOAD_TXNS_SQL = with_canonical("SELECT * EXCLUDE (txn_day) FROM clean_txns")

LOAD_ACCOUNTS_SQL = with_canonical("SELECT * FROM accounts_loaded")

LOAD_LOANS_SQL = with_canonical("SELECT * FROM loans_loaded")
