"""Near-duplicate passages between documents, found with compact windows.

Two passages of fifty words that share four fifths of their five-word shingles
have a run of 25 equal words in common. So a text is read as a sequence of
twelve-word grams, and every hash function has a smallest gram in each stretch
that such a run covers. All stretches that share one smallest gram form a
compact window: they start between ``left`` and the gram and end between it and
``right``. The windows are the nodes of the Cartesian tree over the hash values,
so a text of n grams has about 2n/t windows with room for t grams (after Peng
et al., "Near-Duplicate Sequence Search at Scale", 2023).

Windows with the same smallest gram, and the same words next to it on one side,
are joined with the first of them. Where windows of both hash functions overlap
in both documents, with room for the run, the documents are compared shingle by
shingle. A window that the first document does not explain is compared with
all others that have the same gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.fingerprints import SHINGLE, shingle_hashes
from ledgerlens.llm.shared import stored
from ledgerlens.operators.graph import connected_components

WORDS = 50
SIMILARITY = 0.8
GAP = 32
# A run of equal words holds the smallest gram of each function, so windows of both must meet.
FUNCTIONS = 2
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Documents that meet in more windows than this are compared without a look at how the windows overlap.
FEW = 32


def equal_run(words: int, similarity: float) -> int:
    """The fewest shingles in the longest run that two similar passages share.

    A changed, added or missing word, or another order, costs each passage at
    least ``SHINGLE - 1`` shingles that the other lacks.
    """
    n, lost = words - SHINGLE + 1, SHINGLE - 1
    runs = [n]
    for breaks in range(1, n // lost + 2) if similarity < 1 else ():
        length = max(n, lost * breaks * (1 + similarity) / (1 - similarity))
        runs.append(int((length - lost * breaks) // (breaks + 1)))
    return max(1, min(runs))


def compact_windows(values: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """``left, smallest, right`` of every window with room for ``shortest`` values; the first of equal values is smallest."""
    found, todo = [], [(0, len(values) - 1)] if len(values) >= shortest else []
    while todo:
        left, right = todo.pop()
        at = left + int(values[left:right + 1].argmin())
        found.append((left, at, right))
        if at - left >= shortest:
            todo.append((left, at - 1))
        if right - at >= shortest:
            todo.append((at + 1, right))
    return found


def _run_ends(a: np.ndarray, b: np.ndarray, cost: float) -> np.ndarray:
    """``end in a, end in b, score`` of each run of equal shingles in turn, both texts read from a common start.

    Each run begins at the nearest equal shingles after the one before it.
    The score counts equal shingles, less ``cost`` for each other one in either text.
    """
    p = q = 0
    score = best = 0.0
    ends = []
    while True:
        n = min(len(a) - p, len(b) - q)
        differ = a[p:p + n] != b[q:q + n]
        run = int(differ.argmax()) if differ.any() else n
        p, q, score = p + run, q + run, score + run
        best = max(best, score)
        ends.append((p, q, score))
        i, j = np.nonzero(a[p:p + GAP, None] == b[q:q + GAP])
        if not len(i):
            break
        k = int((i + j).argmin())
        p, q, score = p + int(i[k]), q + int(j[k]), score - cost * int(i[k] + j[k])
        if score < best - 2 * GAP * cost:
            break
    return np.array(ends)


def similar_spans(a: np.ndarray, b: np.ndarray, hits: list[tuple[int, int]], words: int = WORDS,
                  similarity: float = SIMILARITY) -> list[tuple[int, int, int, int, float]]:
    """Spans of shingles ``start, length`` in ``a`` and in ``b`` with their Jaccard similarity.

    ``hits`` pairs the places of equal shingles. Around each, the texts are
    read side by side in both directions, over gaps of fewer than ``GAP``
    shingles, and the longest span that is similar enough is kept. Passages
    further apart in either text, or in another order, are spans of their own.
    """
    cost = similarity / max(1 - similarity, 1e-9)
    found: list[tuple[int, int, int, int, float]] = []
    # How far the run of equal shingles at the last hit on each alignment goes: hits inside it have the same spans.
    known: dict[int, int] = {}
    for p, q in sorted(hits):
        if p < known.get(q - p, 0) or any(s <= p < s + n and t <= q < t + m for s, n, t, m, _ in found):
            continue
        after, before = _run_ends(a[p:], b[q:], cost), _run_ends(a[p::-1], b[q::-1], cost)
        known[q - p] = p + int(after[0, 0])
        # The hit itself is counted in both directions.
        shortest = np.minimum(before[:, None, 0] + after[:, 0], before[:, None, 1] + after[:, 1]) - 1
        similar = (before[:, None, 2] + after[:, 2] - 1 >= 0) & (shortest + SHINGLE - 1 >= words)
        left, right = np.nonzero(similar)
        for k in np.argsort(-shortest[left, right], kind="stable"):
            (i, j, _), (m, n, _) = before[left[k]].astype(int), after[right[k]].astype(int)
            x, y = np.unique(a[p - i + 1:p + m]), np.unique(b[q - j + 1:q + n])
            both = len(np.intersect1d(x, y, assume_unique=True))
            if (jaccard := both / (len(x) + len(y) - both)) >= similarity:
                found.append((int(p - i + 1), int(i + m - 1), int(q - j + 1), int(j + n - 1), jaccard))
                break
    return found


def _joined(shingles: np.ndarray, offsets: set[int], n: int) -> np.ndarray:
    """One hash for the shingles at the given offsets from each of ``n`` places."""
    out = np.zeros(n, dtype=np.uint64)
    for k in sorted(offsets):
        out = out * np.uint64(0x9E3779B97F4A7C15) + shingles[k:k + n]
        out ^= out >> np.uint64(31)
    return out


def repeated_passages(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of at least ``words`` words that a document nearly shares with an earlier one.

    Returns ``doc_id``, ``start`` and ``n_words`` (the passage, in words),
    ``other_id``, ``other_start``, ``other_words``, ``similarity`` (Jaccard
    similarity of the passages' five-word shingles) and ``class_id``. A passage that many
    documents hold is reported for each of them against the first document
    that has it, not for each pair; a document may be reported against a
    second one as well. Any two documents that nearly share a passage have the same
    ``class_id``, the smallest id that such passages lead to, and a copy of a whole
    text is reported against the first one. Rows without an id or with fewer words have no passages;
    rows that share an id are taken as one by their first text.
    """
    run = equal_run(words, similarity)
    gram = max(1, run * 2 // 5)
    room = run - gram + 1
    # The run goes on for at least this many words on one side of a gram in it.
    side = room // 2
    near = min(side, SHINGLE)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                keys, ids, places, sides = [], [], [], []
                for d, t in zip(b.column(0).slice(at, 500).to_pylist(), b.column(1).slice(at, 500), strict=True):
                    shingles = shingle_hashes(t.as_py() or "")
                    n = len(shingles) - gram + 1
                    if n < room:
                        continue
                    grams = _joined(shingles, {*range(0, gram, SHINGLE), gram - 1}, n)
                    # Zero where the text ends before the side does.
                    before, after = np.zeros(n, dtype=np.int32), np.zeros(n, dtype=np.int32)
                    if side and n > side:
                        low = np.uint64(0x7FFFFFFF)
                        before[side:] = (_joined(shingles, {0, side - near}, n - side) & low).astype(np.int32) | 1
                        after[:n - side] = (_joined(shingles, {gram - 1 + near, gram - 1 + side}, n - side) & low).astype(np.int32) | 1
                    for k, factor in enumerate(_FACTORS):
                        values = grams * factor
                        own = np.array(compact_windows(values, room), dtype=np.int32)
                        keys.append(values[own[:, 1]] // np.uint64(FUNCTIONS) * np.uint64(FUNCTIONS) + np.uint64(k))
                        ids.append(np.full(len(own), d))
                        places.append(own)
                        sides.append(np.stack([before[own[:, 1]], after[own[:, 1]]]))
                if keys:
                    left, smallest, right = np.concatenate(places).T
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids), pa.int64()),
                         *(pa.array(np.ascontiguousarray(x)) for x in (smallest, left, right, *np.concatenate(sides, axis=1)))],
                        names=["key", "doc_id", "at", "left", "right", "before", "after"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, other = None, np.zeros(0, dtype=np.uint64)
        for b in batches:
            rows = []
            for d, o, hits, mine, theirs in zip(*b.columns, strict=True):
                # The join leaves the rows of one other document together.
                if o.as_py() != last:
                    last, other = o.as_py(), shingle_hashes(theirs.as_py() or "")
                places = [(h["at"], h["other_at"]) for h in hits.as_py()]
                for s, n, t, m, j in similar_spans(shingle_hashes(mine.as_py() or ""), other, places, words, similarity):
                    rows.append((d.as_py(), s, n + SHINGLE - 1, o.as_py(), t, m + SHINGLE - 1, j))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                 names=["doc_id", "start", "n_words", "other_id", "other_start", "other_words", "similarity"])

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).filter("doc_id is not null")

    def verified(met: DataFrame, whole: DataFrame | None = None) -> DataFrame:
        """The passages around windows that meet, where those of two functions overlap, and those of ``whole`` texts."""
        pairs = met.groupBy("doc_id", "other_id").agg(
            F.collect_set(F.struct("key", "at", "left", "right", "other_at", "other_left", "other_right")).alias("hits"))
        pairs = pairs.filter((F.size("hits") > FEW) | F.exists("hits", lambda x: F.exists("hits", lambda y: _overlap(x, y, room))))
        pairs = pairs.select("doc_id", "other_id", F.transform("hits", lambda x: F.struct(
            x["at"].alias("at"), x["other_at"].alias("other_at"))).alias("hits"))
        pairs = stored(pairs if whole is None else pairs.unionByName(whole), "passage-pairs")
        needed = pairs.select("doc_id").union(pairs.select("other_id")).distinct()
        held = stored(texts.join(needed, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")), "passage-texts")
        both = pairs.join(held.withColumnRenamed("text", "mine"), "doc_id").join(
            held.select(F.col("doc_id").alias("other_id"), F.col("text").alias("theirs")), "other_id")
        return stored(both.select("doc_id", "other_id", "hits", "mine", "theirs").mapInArrow(
            compare, "doc_id long, start long, n_words long, other_id long, other_start long, other_words long, similarity double"),
            "passages")

    # Copies of a whole text meet only the first one.
    same = texts.select("doc_id", F.md5("text").alias("digest"))
    copies = stored(same.withColumn("other_id", F.min("doc_id").over(Window.partitionBy("digest"))).filter(
        "doc_id != other_id and digest is not null").groupBy("doc_id").agg(F.min("other_id").alias("other_id")), "text-copies")
    whole = copies.withColumn("hits", F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("other_at"))))

    found = texts.mapInArrow(windows, "key long, doc_id long, at int, left int, right int, before int, after int")
    by_key = Window.partitionBy("key")
    found = found.withColumn("first", F.min("doc_id").over(by_key)).withColumn("last", F.max("doc_id").over(by_key)).filter("first < last")
    # Each window stands once for the words before its gram and once for those after it.
    beside = F.explode(F.array(F.col("before").cast("long"), -F.col("after").cast("long")))
    sided = found.select("key", beside.alias("side"), "doc_id", "at", "left", "right").filter("side != 0" if side else "true")
    by_side = Window.partitionBy("key", "side")
    shared = sided.join(copies, "doc_id", "left_anti").withColumn("first", F.min(F.struct("doc_id", "at", "left", "right")).over(
        by_side)).withColumn("last", F.max("doc_id").over(by_side)).filter("first.doc_id < last").drop("last")
    shared = stored(shared, "shared-windows")
    later = shared.filter("doc_id != first.doc_id")
    spans = verified(later.select("key", "doc_id", "at", "left", "right", *_other("first.")), whole)
    # What the first document explains is linked through it; all else is compared with every document, earlier or later.
    explained = spans.select(F.col("doc_id").alias("_doc"), F.col("other_id").alias("_other"), "start",
                             (F.col("start") + F.col("n_words") - SHINGLE).alias("end"))
    left = later.join(explained, (F.col("doc_id") == F.col("_doc")) & (F.col("first.doc_id") == F.col("_other"))
                      & F.col("at").between(F.col("start"), F.col("end")), "left_anti")
    others = shared.groupBy("key", "side", "doc_id").agg(F.min(F.struct("at", "left", "right")).alias("o")).select(
        "key", "side", F.col("doc_id").alias("other_id"), *(F.col(f"o.{x}").alias(f"other_{x}") for x in ("at", "left", "right")))
    met = left.join(others, ["key", "side"]).filter("other_id != doc_id and other_id != first.doc_id")
    columns = ["doc_id", "at", "left", "right"]
    swapped = met.filter("other_id > doc_id").select("key", *(F.col(f"other_{c}".replace("doc_", "")).alias(c) for c in columns), *_other(""))
    met = met.filter("other_id < doc_id").select("key", *columns, "other_id", "other_at", "other_left", "other_right").unionByName(swapped)
    spans = stored(spans.unionByName(verified(met)).distinct(), "passages")
    classes = connected_components(spans.select(F.col("doc_id").alias("src"), F.col("other_id").alias("dst")).distinct())
    return spans.join(classes.select(F.col("node").alias("doc_id"), F.col("component_id").alias("class_id")), "doc_id")


def _other(row: str) -> list[Column]:
    return [F.col(f"{row}doc_id").alias("other_id"), *(F.col(f"{row}{x}").alias(f"other_{x}") for x in ("at", "left", "right"))]


def _overlap(x: Column, y: Column, shortest: int) -> Column:
    """Whether two functions' windows have a passage in common, in both documents, that holds both smallest shingles."""
    met = F.pmod(x["key"], F.lit(FUNCTIONS)) < F.pmod(y["key"], F.lit(FUNCTIONS))
    for side in ("", "other_"):
        start, end = F.greatest(x[f"{side}left"], y[f"{side}left"]), F.least(x[f"{side}right"], y[f"{side}right"])
        met &= (end - start + 1 >= shortest) & (start <= F.least(x[f"{side}at"], y[f"{side}at"])) & (
            end >= F.greatest(x[f"{side}at"], y[f"{side}at"]))
    return met
