"""A table of alerts kept current by raising and withdrawing single alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_date
from ledgerlens.plans.incremental import DATE_COL
from ledgerlens.sources.tables import read_current, write_batch


def apply_changes(spark: SparkSession, table_dir: str, batch: str, changes: DataFrame, keys: Sequence[str]) -> None:
    """Commit ``changes`` as ``batch``: rows with ``alert`` true replace the row of the same ``keys``, others remove it.

    Only the dates (of ``ts``) that have changes are written again.
    """
    dated = changes.withColumn(DATE_COL, utc_date("ts"))
    dates = sorted(r[0] for r in dated.select(DATE_COL).distinct().collect())
    now = dated.filter("alert").drop("alert")
    held = read_current(spark, table_dir, DATE_COL)
    if held is not None:
        kept = held.filter(F.col(DATE_COL).isin(dates)).join(dated.select(*keys), list(keys), "left_anti")
        now = now.unionByName(kept)
    write_batch(spark, table_dir, batch, now, DATE_COL, [d.isoformat() for d in dates])
