"""Drop lines that many documents share.

Line hashes and the number of documents holding them are kept in sorted runs
on shared storage. Each batch of documents anti-joins the runs, so lines
already known to be common are not counted again, and adds its own counts as
a new run. When a level has gathered several runs they are merged into one
run of the next level, so the number of runs stays logarithmic in the number
of batches and each hash is rewritten only a few times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.shared import free_names, new_folder, stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Parts into which the texts that hold a line are dealt.
SALTS = 8
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


class LineRuns:
    """Levelled runs ``a, b, n``: a line's 128-bit hash and the number of documents that hold it."""

    def __init__(self, spark: SparkSession, common: int, fanout: int = 4):
        self.spark = spark
        self.common = common
        self.fanout = fanout
        self.folder = new_folder(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/run-{self.written}"
        counts.sortWithinPartitions("a", "b").write.parquet(path)
        self.written += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("a long, b long, n long").parquet(*paths).groupBy("a", "b").agg(F.sum("n").alias("n"))

    def common_lines(self) -> DataFrame | None:
        """Hashes of lines found in at least ``common`` documents so far."""
        paths = [p for level in self.levels for p in level]
        return self._merged(paths).filter(F.col("n") >= self.common).select("a", "b") if paths else None

    def add(self, lines: DataFrame) -> None:
        """Count a batch: one row ``a, b`` for each document and distinct line."""
        counts = lines.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
        known = self.common_lines()
        self._write(counts if known is None else counts.join(known, ["a", "b"], "left_anti"), 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            paths, self.levels[level] = self.levels[level], []
            self._write(self._merged(paths), level + 1)
            level += 1


def _key(line: bytes) -> bytes:
    return line.strip(WHITE_SPACE).translate(LOWER)


def _hashes(text: str | None) -> np.ndarray:
    """The 128-bit hash of each line as two longs; blank lines have zeros and are never dropped."""
    from xxhash import xxh3_128_digest

    keys = [_key(x) for x in (text or "").encode().split(b"\n")]
    return np.frombuffer(b"".join(xxh3_128_digest(k) if k else bytes(16) for k in keys), dtype="<i8").reshape(-1, 2)


def _text_key(text: str | None) -> np.ndarray:
    from xxhash import xxh3_128_digest

    return np.frombuffer(xxh3_128_digest((text or "").encode()), dtype="<i8")


def _line_table(docs: DataFrame, text: str, batches: int) -> DataFrame:
    """One row for each document and distinct line: batch, hash of the text (``t, u``), hash of the line (``a, b``)."""
    def compute(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for at in range(0, batch.num_rows, 1000):
                out = []
                for t in batch.column(0).slice(at, 1000):
                    lines = np.unique(_hashes(t.as_py()), axis=0)
                    lines = lines[lines.any(axis=1)]
                    out.append(np.concatenate([np.broadcast_to(_text_key(t.as_py()), lines.shape), lines], axis=1))
                flat = np.concatenate(out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((flat[:, 0] % batches).astype(np.int32)), *[pa.array(np.ascontiguousarray(c)) for c in flat.T]],
                    names=["batch", "t", "u", "a", "b"])

    return docs.select(F.col(text).cast("string")).mapInArrow(compute, "batch int, t long, u long, a long, b long")


def drop_common_lines(docs: DataFrame, common: int = 10, batches: int = 4, text: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``common`` documents hold, plus ``n_lines`` and ``n_dropped``.

    Texts are split at newlines; lines are compared without white space at
    their ends and with ASCII capitals in lower case. Blank lines always stay.
    A null or empty text is one empty line. Every row counts as a document,
    repeated rows too. The corpus is taken in ``batches`` steps; their number
    does not change the result. Existing columns of the two names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    folder = f"{new_folder(spark, 'lines')}/rows"
    _line_table(docs, text, batches).write.option("compression", "zstd").partitionBy("batch").parquet(folder)
    table = spark.read.schema("t long, u long, a long, b long, batch int").parquet(folder)
    runs = LineRuns(spark, common)
    for i in range(batches):
        runs.add(table.filter(F.col("batch") == i))
    # What to drop is listed once for each distinct text, not for each copy. A line that most texts hold meets them in several tasks.
    common_lines = runs.common_lines().select("a", "b", F.explode(F.array(*map(F.lit, range(SALTS)))).alias("salt"))
    dropped = (table.select("t", "u", "a", "b", F.pmod("t", F.lit(SALTS)).cast("int").alias("salt")).join(common_lines, ["a", "b", "salt"], "left_semi")
               .groupBy("t", "u").agg(F.collect_set("a").alias("_drop")))
    # Written first, so that the join below can split the copies of one text over tasks.
    dropped = stored(dropped, "dropped-lines")

    key_1, key_2 = free_names(docs, "key_1", "key_2")

    def text_keys(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            keys = np.array([_text_key(t.as_py()) for t in b.column(b.schema.get_field_index(text))]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy())],
                                             names=[*b.schema.names, key_1, key_2])

    def rewrite(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            at = b.schema.get_field_index(text)
            kept, total, gone = [], [], []
            for t, drop in zip(b.column(at), b.column(b.num_columns - 1), strict=True):
                t, drop = t.as_py() or "", drop.values
                if drop is None:
                    kept.append(t)
                    total.append(t.count("\n") + 1)
                    gone.append(0)
                    continue
                stay = ~np.isin(_hashes(t)[:, 0], drop.to_numpy())
                kept.append("\n".join(x for x, s in zip(t.split("\n"), stay.tolist(), strict=True) if s))
                total.append(len(stay))
                gone.append(int(len(stay) - stay.sum()))
            columns = list(b.columns)[:-1]
            columns[at] = pa.array(kept, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                                             names=[*b.schema.names[:-1], "n_lines", "n_dropped"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    keyed = docs.mapInArrow(text_keys, f"{fields}, `{key_1}` long, `{key_2}` long")
    joined = keyed.join(dropped, (keyed[key_1] == dropped["t"]) & (keyed[key_2] == dropped["u"]), "left").select(
        *[keyed[f"`{c}`"] for c in docs.columns], dropped["_drop"])
    return joined.mapInArrow(rewrite, f"{fields}, n_lines long, n_dropped long")
