"""Money semantics of the ledger: transaction direction and US-dollar value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine transaction types of the canonical ledger.
TXN_TYPES = (
    "card_purchase", "withdrawal", "deposit", "transfer_out", "transfer_in",
    "bill_payment", "fee", "interest", "refund",
)
# Types that take money out of the account; the other four bring money in.
DEBIT_TYPES = ("card_purchase", "withdrawal", "transfer_out", "bill_payment", "fee")
CREDIT_TYPES = ("deposit", "transfer_in", "interest", "refund")

# Order in which a transaction's status moves; a later status wins a tie.
STATUS_ORDER = ("pending", "posted", "declined", "reversed")


def is_debit(txn_type="txn_type") -> Column:
    c = F.col(txn_type) if isinstance(txn_type, str) else txn_type
    return c.isin(*DEBIT_TYPES)


def is_credit(txn_type="txn_type") -> Column:
    c = F.col(txn_type) if isinstance(txn_type, str) else txn_type
    return c.isin(*CREDIT_TYPES)


def signed_amount(amount="amount", txn_type="txn_type") -> Column:
    """Amount with the sign of its direction: credits positive, debits negative."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(is_credit(txn_type), a).when(is_debit(txn_type), -a)


def status_rank(status="status") -> Column:
    c = F.col(status) if isinstance(status, str) else status
    expr = F.lit(-1)
    for i, s in reversed(list(enumerate(STATUS_ORDER))):
        expr = F.when(c == s, F.lit(i)).otherwise(expr)
    return expr


def usd_exact(amount, rate) -> Column:
    """Exact decimal product of an amount and a US-dollar rate.

    Sums are taken over this exact value and turned into a double only at
    the end, so a total does not depend on the order rows are added in.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    r = F.col(rate) if isinstance(rate, str) else rate
    return a * r


def to_double(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def exact_sum(c) -> Column:
    """Sum of a double column taken exactly in decimal, returned as a double.

    Floating-point addition depends on the order rows meet in, which differs
    between runs of a distributed aggregate; summing in decimal does not.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast("decimal(38,12)")).cast("double")


def ratio(num, den) -> Column:
    """num / den as a double, null when den is 0 or null."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))
