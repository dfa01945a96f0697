"""Scratch folders and files on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.sinks import shared_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the cluster's shared folder."""
    return f"{shared_dir(spark)}/llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet on shared storage and read back.

    Later steps then read the rows instead of computing them again, and a
    lost executor costs only the tasks it was running.
    """
    path = f"{new_folder(df.sparkSession, label)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        free.append(name)
    return free


def file_system(uri: str):
    """Arrow's file system and inner path for a URI or an absolute path, from inside a task."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def spread(df: DataFrame, column: str) -> DataFrame:
    """Deal a table of few rows, each standing for much work, over many tasks."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, column)
