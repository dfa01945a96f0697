"""Text normalisation for names, emails, phones and counterparties."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def squeeze_spaces(c) -> Column:
    """Trim and replace every run of white space by one space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


@pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition (Spark has no built-in for it)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


@pandas_udf(T.StringType())
def casefold(s: pd.Series) -> pd.Series:
    """Full Unicode case folding, so that case never matters in a comparison."""
    return s.map(lambda v: v.casefold() if isinstance(v, str) else v)


def clean_name(c) -> Column:
    """NFC, trimmed, white-space runs made one space, case kept."""
    return squeeze_spaces(nfc(F.col(c) if isinstance(c, str) else c))


def clean_email(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def phone_digits(c) -> Column:
    """'+' followed by the digits of a phone number."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.concat(F.lit("+"), F.regexp_replace(c, r"[^0-9]", "")))


def counterparty_key(merchant_id="merchant_id", account_id="counterparty_account_id",
                     name="counterparty_name") -> Column:
    """One key per payee: merchant, else internal account, else outside name.

    'm:<merchant_id>', 'a:<account_id>' or 'n:<NAME>' (trimmed, single-spaced,
    upper-cased); null when none is set.
    """
    m = F.col(merchant_id) if merchant_id is not None else F.lit(None)
    a = F.col(account_id)
    n = F.upper(squeeze_spaces(name))
    return (
        F.when(m.isNotNull(), F.concat(F.lit("m:"), m.cast("string")))
        .when(a.isNotNull(), F.concat(F.lit("a:"), a.cast("string")))
        .when(F.col(name).isNotNull(), F.concat(F.lit("n:"), n))
    )
