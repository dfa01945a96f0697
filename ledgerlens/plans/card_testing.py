"""Stolen cards that are tested with small purchases before a large one."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import usd_exact
from ledgerlens.functions.time import US_PER_HOUR, epoch_us, floor_div, utc_date
from ledgerlens.operators.rates import with_daily_rate
from ledgerlens.sources.canonical import with_canonical


def card_testing_sequences(txns: DataFrame, daily_rates: DataFrame, small: Decimal = Decimal(20), large: Decimal = Decimal(100),
                           window_us: int = US_PER_HOUR, min_small: int = 3) -> DataFrame:
    """Card purchases of at least ``large`` US dollars that directly follow ``min_small`` or more below ``small``.

    The small ones must lie within ``window_us`` before the large one, with no
    other card purchase of the account in between; declined attempts count.

    A run never reaches further back than the window. Time is therefore cut
    into spans of that length and each purchase is also seen from the next
    span, so a busy card account splits over as many groups as it has spans.
    """
    t = txns.filter(F.col("txn_type") == "card_purchase").select("txn_id", "account_id", "ts", "status", "amount", "currency")
    priced = with_daily_rate(t, daily_rates, "currency", utc_date("ts"), "rate").withColumn("usd", usd_exact("amount", "rate"))
    seen = (priced.filter("usd is not null").select("txn_id", "account_id", "ts", "status", "usd", epoch_us("ts").alias("us"))
            .withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("span", floor_div("us", window_us) + F.col("later")))
    in_order = Window.partitionBy("account_id", "span").orderBy("us", "txn_id").rowsBetween(Window.unboundedPreceding, -1)
    # Purchases that aren't small end a run and so number the runs; each belongs to the run it ends.
    is_small = F.col("usd") < small
    runs = seen.withColumn("run", F.coalesce(F.count(F.when(~is_small, 1)).over(in_order), F.lit(0)))
    run = ["account_id", "span", "run"]
    end = F.when((F.col("usd") >= large) & (F.col("later") == 0), F.struct("us", "txn_id", "ts", "status", "usd"))
    ended = runs.withColumn("end", F.max(end).over(Window.partitionBy(*run)))
    tests = ended.filter(is_small & F.col("end").isNotNull() & (F.col("us") >= F.col("end.us") - window_us))
    found = tests.groupBy(*run, "end").agg(F.count(F.lit(1)).alias("n_small"), F.sum("usd").alias("small_usd"),
                                           F.min("ts").alias("first_small_ts")).filter(F.col("n_small") >= min_small)
    return found.select("end.txn_id", "account_id", "end.ts", "end.status", F.col("end.usd").cast("double").alias("amount_usd"),
                        "n_small", F.col("small_usd").cast("double").alias("small_usd"), "first_small_ts")


CARD_TESTING_SEQUENCES_SQL = with_canonical("""
, c AS (SELECT t.txn_id, t.account_id, t.ts, t.status, t.amount * r.usd_per_unit AS usd
        FROM clean_txns t JOIN fx_daily r ON r.currency = t.currency AND r.rate_date = t.txn_day
        WHERE t.txn_type = 'card_purchase' AND r.usd_per_unit IS NOT NULL),
n AS (SELECT *, count(*) FILTER (WHERE usd >= 20) OVER (PARTITION BY account_id ORDER BY ts, txn_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run FROM c)
SELECT x.txn_id, x.account_id, x.ts, x.status, CAST(x.usd AS DOUBLE) AS amount_usd, count(*) AS n_small,
       CAST(sum(s.usd) AS DOUBLE) AS small_usd, min(s.ts) AS first_small_ts
FROM n x JOIN n s ON s.account_id = x.account_id AND s.run = x.run AND s.usd < 20 AND s.ts >= x.ts - INTERVAL 1 HOUR
WHERE x.usd >= 100 GROUP BY ALL HAVING count(*) >= 3
""")
