"""Global positions (1..n) in a total order, computed without a single-task sort.

Spark's ``row_number()`` over an unpartitioned window moves every row into
one task. Here the rows are range-partitioned by the order instead, numbered
within each range, and shifted by the sizes of the ranges before them; only
one count per range (at most the number of partitions) is combined centrally.
The ranged rows are checkpointed first: each evaluation of a range partitioning
samples its own bounds, so numbers and offsets must come from the same one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_positions(df: DataFrame, order: Sequence[Column], out: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique key) so positions
    are reproducible.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range partition: the running total needs no partitioning.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_range", "_local", "_offset"))


def global_cumsum(df: DataFrame, order: Sequence[Column], value: str, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: the running sum of ``value`` over all rows up to this one under ``order``.

    Same scheme as ``global_positions``: range partitions, running sums within
    each, shifted by the totals of earlier partitions.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    upto = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(upto))
    sizes = ranged.groupBy("_range").agg(F.sum(value).alias("_size"))
    # One row per range partition: the running total needs no partitioning.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(out, F.col("_local") + F.col("_offset"))
            .drop("_range", "_local", "_offset"))
