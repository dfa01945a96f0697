"""Read the raw bank tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema.

    ``fmt`` may be ``parquet`` (the default, with filter and column pushdown)
    or ``csv`` (a header row is expected; the declared schema still applies).
    """
    schema = RAW_SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(data_dir, name))
    if fmt == "csv":
        return reader.option("header", True).csv(f"{data_dir.rstrip('/')}/{name}.csv")
    raise ValueError(f"unsupported format: {fmt}")
