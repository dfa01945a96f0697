"""Date-partitioned tables maintained incrementally, with a commit log.

Each batch writes the partitions it changes into a fresh folder, then
appends one entry to the table's commit log naming the batch, the partition
values it wrote and the folder. A partition's current data is the folder of
the newest log entry that wrote it. Writing the log entry is the commit: a
batch that stopped before it left no visible change, and rerunning it writes
the same partitions again. Nothing is rewritten in place or deleted.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.sinks import _fs, list_children, path_exists

LOG = "_log"


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def commit_log(spark: SparkSession, table_dir: str) -> list[dict]:
    """Committed entries in commit order."""
    names = [n for n in list_children(spark, f"{table_dir}/{LOG}") if n.endswith(".json")]
    return [json.loads(_read_text(spark, f"{table_dir}/{LOG}/{n}")) for n in names]


def committed_batches(spark: SparkSession, table_dir: str) -> set[str]:
    return {e["batch"] for e in commit_log(spark, table_dir)}


def current_paths(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """Partition value -> folder holding its current data."""
    out: dict[str, str] = {}
    for e in commit_log(spark, table_dir):
        for v in e["partitions"]:
            out[v] = e["path"]
    return out


def read_current(spark: SparkSession, table_dir: str, column: str, schema=None) -> DataFrame | None:
    """The table as of its last commit, or None when nothing is committed."""
    paths = current_paths(spark, table_dir)
    if not paths:
        return None
    # A partition a commit names but did not write became empty in that commit.
    files = [f"{paths[v]}/{column}={v}" for v in sorted(paths)]
    files = [f for f in files if path_exists(spark, f)]
    if not files:
        return None
    groups: dict[str, list[str]] = {}
    for f in files:
        base = f.rsplit("/", 1)[0]
        groups.setdefault(base, []).append(f)
    reader = spark.read if schema is None else spark.read.schema(schema)
    frames = [reader.option("basePath", base).parquet(*fs) for base, fs in sorted(groups.items())]
    out = frames[0]
    for fr in frames[1:]:
        # Folders written before a table lost or gained columns are still read.
        out = out.unionByName(fr, allowMissingColumns=True)
    return out


def write_batch(spark: SparkSession, table_dir: str, batch: str, df: DataFrame, column: str,
                partitions: list[str]) -> None:
    """Write ``df`` (holding exactly the given partitions) and commit it as ``batch``.

    The rows of a partition are gathered first, so that it gets a file for each full task and not one from every task.
    """
    folder = f"{table_dir}/data/{batch}-{uuid.uuid4().hex[:8]}"
    df.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(folder)
    seq = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"-{time.time_ns() % 10**9:09d}"
    entry = {"batch": batch, "partitions": sorted(partitions), "path": folder}
    _write_text(spark, f"{table_dir}/{LOG}/{seq}-{uuid.uuid4().hex[:6]}.json", json.dumps(entry))


__all__ = ["commit_log", "committed_batches", "current_paths", "path_exists", "read_current", "write_batch"]
