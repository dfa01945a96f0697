"""Writing tables to shared storage, committed as a whole.

A job writes every run into a fresh run folder under the table's folder and
marks the run committed only after all of its files are written. Readers
take the newest committed run, so a reader never sees a half-written table,
a rerun simply publishes a new identical run, and nothing is ever deleted
by the library.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"
OUTPUT_CONF = "ledgerlens.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """Root folder for the library's tables on storage every executor sees.

    ``ledgerlens.output.dir`` wins when set; otherwise a folder under the
    cluster's checkpoint directory (``spark.checkpoint.dir``) is used.
    """
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    cp = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not cp:
        raise RuntimeError(f"set spark.checkpoint.dir or {OUTPUT_CONF} to a shared folder")
    return cp.rstrip("/") + "/ledgerlens"


def dataset_dir(spark: SparkSession, data_dir: str) -> str:
    """Output folder for the tables derived from one input folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (scratch tables of one computation)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def new_run(table_dir: str) -> str:
    run_id = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
    return f"{table_dir}/run={run_id}"


def commit(spark: SparkSession, run_dir: str) -> None:
    touch(spark, f"{run_dir}/{COMMIT_MARKER}")


def latest_run(spark: SparkSession, table_dir: str) -> str | None:
    """Newest committed run folder of a table, or None."""
    for name in reversed(list_children(spark, table_dir)):
        if name.startswith("run=") and path_exists(spark, f"{table_dir}/{name}/{COMMIT_MARKER}"):
            return f"{table_dir}/{name}"
    return None


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Save a DataFrame as Parquet or CSV (with a header row)."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def publish(spark: SparkSession, tables: dict[str, tuple[DataFrame, Sequence[str]]], table_dir: str) -> str:
    """Write several tables into one new run folder and commit them together."""
    run = new_run(table_dir)
    for name, (df, partition_by) in tables.items():
        write_table(df, f"{run}/{name}", partition_by=partition_by)
    commit(spark, run)
    return run


def read_published(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    run = latest_run(spark, table_dir)
    if run is None:
        raise FileNotFoundError(f"no committed run under {table_dir}")
    return spark.read.parquet(f"{run}/{name}")
