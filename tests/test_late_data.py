"""Incremental tables keep rows that arrive late, and global ranks stay exact on many rows."""

import os

from pyspark.sql import functions as F

from ledgerlens.operators.ranking import global_cumsum, global_positions
from ledgerlens.plans.incremental import upsert_txns
from ledgerlens.sources.sinks import new_run, shared_dir
from ledgerlens.sources.tables import commit_log


def test_rows_added_to_a_merged_day_are_merged(spark, sf0001):
    feed = spark.read.parquet(os.path.join(sf0001, "txns.parquet"))
    day = feed.filter(F.to_date("ingested_at").between("2024-03-05", "2024-03-06"))
    target = new_run(f"{shared_dir(spark)}/late")
    upsert_txns(spark, target, day.filter(F.hour("ingested_at") < 12))
    whole = upsert_txns(spark, target, day)
    want = day.select("txn_id").distinct().count()
    assert whole.count() == want and whole.select("txn_id").distinct().count() == want
    before = len(commit_log(spark, target))
    upsert_txns(spark, target, day)
    assert len(commit_log(spark, target)) == before


def test_rows_without_an_ingestion_time_are_merged(spark, sf0001):
    feed = spark.read.parquet(os.path.join(sf0001, "txns.parquet"))
    day = feed.filter(F.to_date("ingested_at") == "2024-03-05")
    undated = F.crc32(F.col("txn_id").cast("string").cast("binary")) % 3 == 0
    day = day.withColumn("ingested_at", F.when(~undated, F.col("ingested_at")))
    assert not day.filter("ingested_at is null").isEmpty()
    whole = upsert_txns(spark, new_run(f"{shared_dir(spark)}/undated"), day)
    assert whole.count() == day.select("txn_id").distinct().count()


def test_global_positions_on_many_rows(spark):
    n = 300_000
    rows = spark.range(n).select(F.xxhash64("id").alias("v"), "id", F.lit("x").alias("extra"), F.lit(1).alias("one"))
    got = global_positions(rows, [F.col("v"), F.col("id")]).agg(F.count_distinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(got) == (n, 1, n)
    got = global_cumsum(rows, [F.col("v"), F.col("id")], "one", "total").agg(F.count_distinct("total"), F.max("total")).first()
    assert tuple(got) == (n, n)
