"""Declared schemas of the raw bank tables.

Raw tables are always read with these schemas so that no job depends on
schema inference, and a feed that drifts fails loudly at the scan.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 8)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BRANCHES = _schema(
    ("branch_id", T.LongType()),
    ("branch_code", T.StringType()),
    ("branch_name", T.StringType()),
    ("city", T.StringType()),
    ("region", T.StringType()),
    ("country_code", T.StringType()),
    ("opened_on", T.DateType()),
    ("closed_on", T.DateType()),
)

MERCHANTS = _schema(
    ("merchant_id", T.LongType()),
    ("merchant_name", T.StringType()),
    ("mcc", T.StringType()),
    ("category", T.StringType()),
    ("country_code", T.StringType()),
    ("city", T.StringType()),
    ("risk_tier", T.StringType()),
    ("onboarded_on", T.DateType()),
)

FX_RATES = _schema(
    ("currency", T.StringType()),
    ("rate_date", T.DateType()),
    ("usd_per_unit", RATE),
)

CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("full_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("date_of_birth", T.DateType()),
    ("segment", T.StringType()),
    ("country_code", T.StringType()),
    ("city", T.StringType()),
    ("home_branch_id", T.LongType()),
    ("kyc_status", T.StringType()),
    ("risk_rating", T.StringType()),
    ("created_at", T.TimestampType()),
)

CUSTOMER_UPDATES = _schema(
    ("change_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("changed_at", T.TimestampType()),
    ("op", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("city", T.StringType()),
    ("country_code", T.StringType()),
    ("segment", T.StringType()),
    ("risk_rating", T.StringType()),
    ("kyc_status", T.StringType()),
    ("source", T.StringType()),
)

ACCOUNTS = _schema(
    ("account_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("branch_id", T.LongType()),
    ("account_number", T.StringType()),
    ("account_type", T.StringType()),
    ("currency", T.StringType()),
    ("status", T.StringType()),
    ("opened_on", T.DateType()),
    ("closed_on", T.DateType()),
    ("balance", MONEY),
    ("overdraft_limit", MONEY),
    ("balance_as_of", T.TimestampType()),
)

LOANS = _schema(
    ("loan_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("account_id", T.LongType()),
    ("branch_id", T.LongType()),
    ("loan_type", T.StringType()),
    ("status", T.StringType()),
    ("principal", MONEY),
    ("annual_rate", T.DecimalType(7, 4)),
    ("term_months", T.IntegerType()),
    ("issued_on", T.DateType()),
    ("maturity_on", T.DateType()),
    ("credit_score", T.IntegerType()),
    ("collateral_value", MONEY),
    ("currency", T.StringType()),
    ("purpose", T.StringType()),
)

LOAN_PAYMENTS = _schema(
    ("payment_id", T.LongType()),
    ("loan_id", T.LongType()),
    ("installment_no", T.IntegerType()),
    ("due_date", T.DateType()),
    ("amount_due", MONEY),
    ("paid_at", T.TimestampType()),
    ("amount_paid", MONEY),
    ("method", T.StringType()),
)

OPENING_BALANCES = _schema(
    ("opening_id", T.LongType()),
    ("account_id", T.LongType()),
    ("booked_on", T.DateType()),
    ("amount", MONEY),
    ("ledger", T.StringType()),
)

LOAN_STATUS_CHANGES = _schema(
    ("status_change_id", T.LongType()),
    ("loan_id", T.LongType()),
    ("changed_on", T.DateType()),
    ("old_status", T.StringType()),
    ("new_status", T.StringType()),
)

TXNS = _schema(
    ("txn_id", T.LongType()),
    ("account_id", T.LongType()),
    ("ts", T.TimestampType()),
    ("ingested_at", T.TimestampType()),
    ("txn_type", T.StringType()),
    ("status", T.StringType()),
    ("amount", MONEY),
    ("currency", T.StringType()),
    ("channel", T.StringType()),
    ("merchant_id", T.LongType()),
    ("counterparty_account_id", T.LongType()),
    ("counterparty_name", T.StringType()),
    ("description", T.StringType()),
    ("device_id", T.StringType()),
    ("ip_address", T.StringType()),
    ("country_code", T.StringType()),
    ("reference", T.StringType()),
)

DISPUTES = _schema(
    ("dispute_id", T.LongType()),
    ("txn_id", T.LongType()),
    ("account_id", T.LongType()),
    ("opened_at", T.TimestampType()),
    ("reason", T.StringType()),
    ("outcome", T.StringType()),
    ("resolved_at", T.TimestampType()),
    ("channel", T.StringType()),
    ("notes", T.StringType()),
)

LOGINS = _schema(
    ("login_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("ts", T.TimestampType()),
    ("device_id", T.StringType()),
    ("ip_address", T.StringType()),
    ("country_code", T.StringType()),
    ("user_agent", T.StringType()),
    ("success", T.BooleanType()),
    ("failure_reason", T.StringType()),
    ("mfa_method", T.StringType()),
)

RAW_SCHEMAS = {
    "branches": BRANCHES,
    "merchants": MERCHANTS,
    "fx_rates": FX_RATES,
    "customers": CUSTOMERS,
    "customer_updates": CUSTOMER_UPDATES,
    "accounts": ACCOUNTS,
    "loans": LOANS,
    "loan_payments": LOAN_PAYMENTS,
    "opening_balances": OPENING_BALANCES,
    "loan_status_changes": LOAN_STATUS_CHANGES,
    "txns": TXNS,
    "disputes": DISPUTES,
    "logins": LOGINS,
}
