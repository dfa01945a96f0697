"""Keep one version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], few: bool = False) -> DataFrame:
    """The first row per ``keys`` under ``order`` (give descending columns for "latest").

    A ``row_number() == 1`` filter lets Spark insert a partial group limit
    before the shuffle, so only one candidate per key and map task crosses
    the network. That sorts every input split, which is wasted when most keys
    have a single row: with ``few`` the rows are sorted after the shuffle only.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    if few:
        return df.withColumn("_before", F.lag(F.lit(1)).over(w)).filter(F.col("_before").isNull()).drop("_before")
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
