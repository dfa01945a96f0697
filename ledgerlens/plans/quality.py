"""Data-quality checks over the raw tables: keys, references, categories, amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import TXN_TYPES

# (table, key columns as reported, key columns) checked for duplicate keys and exact repeats.
KEYED_TABLES = (
    ("customers", "customer_id", ("customer_id",)),
    ("accounts", "account_id", ("account_id",)),
    ("loans", "loan_id", ("loan_id",)),
    ("logins", "login_id", ("login_id",)),
    ("loan_payments", "payment_id", ("payment_id",)),
    ("disputes", "dispute_id", ("dispute_id",)),
    ("customer_updates", "change_id", ("change_id",)),
    ("txns", "txn_id,status", ("txn_id", "status")),
)
# (child table, child column, parent table, parent key) reference checks.
REFERENCES = (
    ("accounts", "customer_id", "customers", "customer_id"),
    ("loans", "customer_id", "customers", "customer_id"),
    ("customer_updates", "customer_id", "customers", "customer_id"),
    ("logins", "customer_id", "customers", "customer_id"),
    ("loans", "account_id", "accounts", "account_id"),
    ("txns", "account_id", "accounts", "account_id"),
    ("txns", "counterparty_account_id", "accounts", "account_id"),
    ("loan_payments", "loan_id", "loans", "loan_id"),
    ("disputes", "txn_id", "txns", "txn_id"),
)


def _row(table: str, column: str, rule: str, count_df: DataFrame) -> DataFrame:
    return count_df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                           F.lit(rule).alias("rule"), F.col("violations").cast("long"))


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check with the number of violating rows, zero counts included.

    Every check is a global aggregate (one row), so the report is a union of
    one-row results; reference checks are anti-joins against the parent keys.
    """
    parts = []
    for table, label, keys in KEYED_TABLES:
        df = tables[table]
        n = df.agg(F.count(F.lit(1)).alias("n"))
        distinct_keys = df.select(*keys).distinct().agg(F.count(F.lit(1)).alias("k"))
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("r"))
        j = n.join(distinct_keys, how="inner").join(distinct_rows, how="inner")
        parts.append(_row(table, label, "duplicate_key", j.select((F.col("n") - F.col("k")).alias("violations"))))
        parts.append(_row(table, "*", "exact_repeat", j.select((F.col("n") - F.col("r")).alias("violations"))))
    for child, col, parent, key in REFERENCES:
        c = tables[child].filter(F.col(col).isNotNull()).select(F.col(col).alias("_ref"))
        p = tables[parent].select(F.col(key).alias("_ref"))
        orphans = c.join(p, "_ref", "left_anti").agg(F.count(F.lit(1)).alias("violations"))
        parts.append(_row(child, col, "orphan_key", orphans))
    txns = tables["txns"]
    fx_ccy = tables["fx_rates"].select(F.col("currency").alias("_c")).distinct()
    bad_type = txns.agg(F.count_if(~F.col("txn_type").isin(*TXN_TYPES) | F.col("txn_type").isNull()).alias("violations"))
    parts.append(_row("txns", "txn_type", "bad_category", bad_type))
    known = fx_ccy.unionByName(txns.sparkSession.range(1).select(F.lit("USD").alias("_c"))).distinct()
    bad_ccy = txns.filter((F.col("currency") != "USD") | F.col("currency").isNull()).join(
        known, txns["currency"] == known["_c"], "left_anti").agg(F.count(F.lit(1)).alias("violations"))
    parts.append(_row("txns", "currency", "bad_category", bad_ccy))
    non_pos = txns.agg(F.count_if(F.col("amount").isNull() | (F.col("amount") <= 0)).alias("violations"))
    parts.append(_row("txns", "amount", "non_positive_amount", non_pos))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
