"""US-dollar conversion: daily rate lookups and as-of rate joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import broadcast_if_small

# A daily rate table has (currencies + 1) x days rows; far below this bound.
RATE_TABLE_ROWS = 500_000


def with_daily_rate(df: DataFrame, daily_rates: DataFrame, currency: str, day, out: str = "usd_rate") -> DataFrame:
    """Add the US-dollar rate of ``currency`` on ``day`` from a daily rate table.

    ``daily_rates`` has ``currency, rate_date, usd_per_unit`` with one row per
    currency and day (the output of ``load_fx_rates``). A currency or day that
    the table lacks gets a null rate.
    """
    day_col = F.col(day) if isinstance(day, str) else day
    rates = broadcast_if_small(
        daily_rates.select(
            F.col("currency").alias("_fx_ccy"),
            F.col("rate_date").alias("_fx_day"),
            F.col("usd_per_unit").alias(out),
        ),
        RATE_TABLE_ROWS,
    )
    left = df.withColumn("_fx_join_day", day_col)
    joined = left.join(
        rates,
        (left[currency] == rates["_fx_ccy"]) & (left["_fx_join_day"] == rates["_fx_day"]),
        "left",
    )
    return joined.drop("_fx_ccy", "_fx_day", "_fx_join_day")


def with_rate_on(df: DataFrame, daily_rates: DataFrame, currency: str, on: dt.date, out: str = "usd_rate") -> DataFrame:
    """Add the US-dollar rate of ``currency`` on one fixed date."""
    rates = broadcast_if_small(
        daily_rates.filter(F.col("rate_date") == F.lit(on)).select(
            F.col("currency").alias("_fx_ccy"), F.col("usd_per_unit").alias(out)
        ),
        RATE_TABLE_ROWS,
    )
    return df.join(rates, F.upper(F.trim(df[currency])) == rates["_fx_ccy"], "left").drop("_fx_ccy")


def asof_rates(keys: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Resolve ``(currency, day)`` keys to the latest published rate on or before the day.

    ``keys`` holds distinct ``currency, day`` pairs (a small set: currencies
    times calendar days). Keys and published rates are merged per currency
    and ordered by date; the last rate seen carries forward to each key.
    Returns ``currency, day, rate_date, usd_per_unit``; US dollars always
    resolve to 1 on the day itself, an unknown currency to nulls.
    """
    published = fx_rates.select(
        "currency",
        F.col("rate_date").alias("day"),
        F.col("rate_date").alias("_pub_date"),
        "usd_per_unit",
        F.lit(0).alias("_is_key"),
    )
    wanted = keys.select(
        "currency", "day",
        F.lit(None).cast("date").alias("_pub_date"),
        F.lit(None).cast("decimal(18,8)").alias("usd_per_unit"),
        F.lit(1).alias("_is_key"),
    )
    w = (Window.partitionBy("currency").orderBy("day", "_is_key")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = wanted.unionByName(published).select(
        "currency", "day", "_is_key",
        F.last("_pub_date", ignorenulls=True).over(w).alias("rate_date"),
        F.last("usd_per_unit", ignorenulls=True).over(w).alias("usd_per_unit"),
    )
    resolved = merged.filter(F.col("_is_key") == 1).drop("_is_key")
    is_usd = F.col("currency") == "USD"
    return resolved.select(
        "currency", "day",
        F.when(is_usd, F.col("day")).otherwise(F.col("rate_date")).alias("rate_date"),
        F.when(is_usd, F.lit(1).cast("decimal(18,8)")).otherwise(F.col("usd_per_unit")).alias("usd_per_unit"),
    )
