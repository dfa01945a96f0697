"""Find benchmark passages inside training documents.

A window is a run of ten consecutive words of a benchmark item (all its words
if it has fewer). Documents holding one are found by winnowing: of every six
consecutive 5-word hashes only the smallest is kept, which still guarantees
that any ten words shared by a document and an item have a kept hash in
common. Texts that share a hash with an item are then compared word for word,
and every occurrence of a window is extended to the exact span it covers.
All steps are Spark column functions; no Python runs on the executors.

Arrays are unnested with the ``outer`` functions: for the others the optimiser
adds a filter on the array's size below the projections, which would evaluate
the nested array expressions again for every element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shared import stored

WINDOW = 10
GRAM = 5
SPAN = WINDOW - GRAM + 1

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def _plain(words: Column) -> Column:
    return F.transform(words, lambda w: F.translate(w, CAPITALS, CAPITALS.lower()))


def _prints(df: DataFrame, text: str, short: list[int], *keep: Column) -> DataFrame:
    """``keep`` and ``print``, the hashes by which a text can be found.

    Each row of the unnested array holds eleven consecutive word hashes: those
    of a window and the word before it, so a hash is kept only where it isn't
    that of the window before. ``short`` lists the lengths of items under ten
    words; for those every run of that many words is hashed. Words are
    compared in full lower case here, which can only add candidates.
    """
    # The two forms of small sigma depend on what follows a word.
    words = words_of(F.replace(F.lower(text), F.lit("\u03c2"), F.lit("\u03c3")))
    d = df.select(*keep, F.transform(words, lambda w: F.xxhash64(w)).alias("_h"))
    shifted = [F.concat(F.array(F.lit(None).cast("long")), F.col("_h")).alias("w0")]
    shifted += [F.slice("_h", k, F.greatest(F.size("_h"), F.lit(0))).alias(f"w{k}") for k in range(1, WINDOW + 1)]
    kept = [c for c in d.columns if c != "_h"]
    d = d.select(*kept, F.explode_outer(F.arrays_zip(*shifted)).alias("w"))
    word = [F.col(f"w.w{k}") for k in range(WINDOW + 1)]
    least = [F.least(*[F.xxhash64(*word[i:i + GRAM]) for i in range(at, at + SPAN)]) for at in (0, 1)]
    found = [F.when(word[WINDOW].isNotNull() & (word[0].isNull() | (least[0] != least[1])), least[1])]
    found += [F.when(word[n].isNotNull(), F.xxhash64(F.lit(n), *word[1:n + 1])) for n in short]
    d = d.select(*kept, found[0].alias("print")) if not short else d.select(*kept, F.explode_outer(F.array(*found)).alias("print"))
    return d.filter(F.col("print").isNotNull())


def _windows(words: Column, n: Column) -> Column:
    """Every run of ``n`` words with its place; none where ``n`` is 0 or there are fewer words."""
    places = F.when((n > 0) & (F.size(words) >= n), F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(n.alias("n"), i.alias("at"),
                                                  F.concat_ws(" ", F.slice(words, i, n)).alias("window")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any occurrence of a window, ``items``
    lists (sorted, as strings) the items with an occurring window. Null texts
    have no words, an item without words has no windows, and items without an
    id count as hits but are not listed. Equal texts are compared once,
    however many rows hold them. Existing columns of the three names are
    replaced.
    """
    docs = docs.drop("n_words", "n_hit", "items")
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), _plain(words_of(F.col(item_text))).alias("words"))
    items = items.withColumn("n", F.least(F.size("words"), F.lit(WINDOW))).filter("n > 0")
    # At most nine lengths, whatever the number of items.
    short = sorted(r["n"] for r in items.filter(F.col("n") < WINDOW).select("n").distinct().collect())
    item_windows = items.select("item", F.inline_outer(_windows(F.col("words"), F.col("n")))).select("item", "window").distinct()

    key = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), F.col(text)).alias("b"))
    suspects = _prints(docs, text, short, key.alias("_key")).join(
        _prints(benchmark, item_text, short).distinct(), "print", "left_semi").select("_key").distinct()
    texts = docs.select(key.alias("_key"), F.col(text).alias("_text")).join(suspects, "_key", "left_semi").dropDuplicates(["_key"])
    texts = texts.select("_key", _plain(words_of(F.col("_text"))).alias("words"))
    runs = F.concat(*[_windows(F.col("words"), F.lit(n)) for n in [*short, WINDOW]])
    hits = stored(texts.select("_key", F.inline_outer(runs)).join(item_windows.select("window").distinct(), "window", "left_semi"),
                  "benchmark-hits")

    # Occurrences in text order; each adds the words that those before it don't cover.
    before = Window.partitionBy("_key").orderBy("at", "n").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("at") + F.col("n")
    covered = hits.select("_key", end.alias("end"), F.greatest("at", F.max(end).over(before)).alias("from")).groupBy("_key").agg(
        F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).cast("long").alias("n_hit"))
    listed = (hits.select("_key", "window").distinct().join(item_windows, "window").groupBy("_key")
              .agg(F.sort_array(F.collect_set("item")).alias("items")))
    # Written first, so that the join below can split the copies of one text over tasks.
    found = stored(covered.join(listed, "_key", "left"), "benchmark-counts")
    result = docs.withColumn("_key", key).join(found, "_key", "left")
    return result.withColumns({
        "n_words": F.size(words_of(F.col(text))).cast("long"), "n_hit": F.coalesce("n_hit", F.lit(0).cast("long")),
        "items": F.coalesce("items", F.array().cast("array<string>"))}).drop("_key")
