"""Spelling variants: words one edit apart, grouped under the spelling that is used most.

Pairs are found by composing finite-state machines: the minimised acceptor of
the vocabulary, a transducer that makes exactly one edit, and the acceptor
again. What the composition accepts are the pairs one edit apart.

Two words one edit apart agree before the edit and after it, so they share
their first or their last half. The work is split by the state that the
acceptor, read forwards or backwards, reaches after that half: each such state
has its own small machines. States with very many words are split once more,
into blocks that are composed pair by pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import stored
from ledgerlens.operators.sizing import broadcast_if_small

RUN = re.compile("[a-zÀ-ÿ]+")
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Distinct words that a task counts before it passes them on.
WORDS_AT_ONCE = 500_000
BLOCK_WORDS = 10_000


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5, text: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs in all texts, A-Z in lower case."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            some = [(w, n) for w, n in held.items() if len(w) >= min_length]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in some], pa.string()), pa.array([n for _, n in some], pa.int64())],
                                              names=["word", "n"])

        for b in batches:
            for t in b.column(0):
                if t.is_valid:
                    held.update(RUN.findall(t.as_py().encode().translate(LOWER).decode()))
                    if len(held) > WORDS_AT_ONCE:
                        yield out()
        yield out()

    partial = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(counted, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


class Acceptor:
    """The smallest deterministic automaton without cycles that accepts just the given words.

    ``arcs[state]`` maps a letter to the next state, ``final`` tells whether a
    word may end there. Words are added in order; once a word leaves a branch,
    the branch is complete and merged with an equal one if there is any.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}
        branch: list[tuple[dict[str, int], list[bool]]] = [({}, [False])]
        last = ""

        def settle(arcs: dict[str, int], final: bool) -> int:
            key = (final, *arcs.items())
            if key not in known:
                known[key] = len(self.arcs)
                self.arcs.append(arcs)
                self.final.append(final)
            return known[key]

        for word in [*sorted(words), ""]:
            same = 0
            while same < min(len(word), len(last)) and word[same] == last[same]:
                same += 1
            while len(branch) > same + 1:
                arcs, final = branch.pop()
                branch[-1][0][last[len(branch) - 1]] = settle(arcs, final[0])
            branch += [({}, [False]) for _ in word[same:]]
            branch[-1][1][0] = True
            last = word
        self.start = settle(branch[0][0], "" in words)


def one_edit_apart(first: Acceptor, second: Acceptor) -> Iterator[tuple[str, str]]:
    """All pairs that ``first``, a transducer making exactly one edit, and ``second`` accept in turn, each once."""
    agree: dict[tuple[int, int], bool] = {}

    def both(p: int, q: int) -> list[tuple[str, int, int]]:
        other = second.arcs[q]
        return [(c, to, other[c]) for c, to in first.arcs[p].items() if c in other]

    def common_ending(p: int, q: int) -> bool:
        """Whether any ending leads from both states to the end of a word."""
        open_pairs = [(p, q)]
        while open_pairs:
            pair = open_pairs[-1]
            if pair not in agree:
                then = [(a, b) for _, a, b in both(*pair)]
                if first.final[pair[0]] and second.final[pair[1]] or any(agree.get(x) for x in then):
                    agree[pair] = True
                elif unknown := [x for x in then if x not in agree]:
                    open_pairs.append(unknown[0])
                    continue
                else:
                    agree[pair] = False
            open_pairs.pop()
        return agree[p, q]

    def endings(p: int, q: int, without: str = "") -> Iterator[str]:
        """The endings that both states accept, but for those that start with ``without``."""
        if not common_ending(p, q):
            return
        if first.final[p] and second.final[q]:
            yield ""
        ahead = [(c, a, b) for c, a, b in both(p, q) if c != without]
        while ahead:
            read, a, b = ahead.pop()
            if common_ending(a, b):
                if first.final[a] and second.final[b]:
                    yield read
                ahead += [(read + c, x, y) for c, x, y in both(a, b)]

    # Before the edit both machines read the same letters. A letter within a
    # run of equal ones counts as added at the end of the run.
    ahead = [("", first.start, second.start)]
    while ahead:
        read, p, q = ahead.pop()
        for c, a in first.arcs[p].items():
            yield from ((read + c + end, read + end) for end in endings(a, q, without=c))
            for d, b in second.arcs[q].items():
                if c != d:
                    yield from ((read + c + end, read + d + end) for end in endings(a, b))
        for d, b in second.arcs[q].items():
            yield from ((read + end, read + d + end) for end in endings(p, b, without=d))
        ahead += [(read + c, a, b) for c, a, b in both(p, q)]


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, near, near_n`` for all ordered pairs of ``words`` (``word, n``, each word once) exactly one edit apart."""
    # The longer word of a pair has as many letters as either word, or one more.
    length = F.char_length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer"))
    half = F.floor(F.col("longer") / 2).cast("int")
    rest = F.char_length("word") - half
    starts = F.struct(F.lit(True).alias("forwards"), F.left("word", half).alias("half"), F.right("word", rest).alias("rest"))
    ends = F.struct(F.lit(False).alias("forwards"), F.right("word", half).alias("half"), F.reverse(F.left("word", rest)).alias("rest"))
    state = ["longer", "forwards", "half"]
    reached = sized.select("n", "longer", F.explode(F.array(starts, ends)).alias("s")).select("n", "longer", "s.*")
    crowded = stored(reached.groupBy(state).agg(F.count(F.lit(1)).alias("held")).filter(F.col("held") > block_words), "crowded-states")
    blocks = F.coalesce(F.ceil(F.col("held") / F.lit(block_words)), F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64("rest"), "blocks").cast("int")
    # Every block meets itself and each other block once.
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1),
                        lambda k: F.struct(F.least(k, "own").alias("a"), F.greatest(k, "own").alias("b")))
    dealt = (reached.join(broadcast_if_small(crowded), state, "left").withColumn("blocks", blocks).withColumn("own", own)
             .select(*state, "rest", "n", "own", F.explode(meets).alias("meet")))
    groups = dealt.groupBy(*state, "meet").agg(F.collect_list(F.struct("rest", "n", "own")).alias("held")).filter(F.size("held") > 1)

    def composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for at, (meet, held) in enumerate(zip(b.column("meet").to_pylist(), b.column("held").to_pylist(), strict=True)):
                n = {x["rest"]: x["n"] for x in held}
                sides = [Acceptor([x["rest"] for x in held if x["own"] == k]) for k in sorted({meet["a"], meet["b"]})]
                for x, y in one_edit_apart(sides[0], sides[-1]):
                    rows.append((at, x, y, n[y]))
                    if len(sides) == 2:
                        rows.append((at, y, x, n[x]))
            at, x, y, n = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([*[b.column(c).take(pa.array(at, pa.int64())) for c in state],
                                              pa.array(x, pa.string()), pa.array(y, pa.string()), pa.array(n, pa.int64())],
                                             names=[*state, "x", "y", "near_n"])

    found = groups.select(*state, "meet", "held").mapInArrow(
        composed, "longer int, forwards boolean, half string, x string, y string, near_n long")

    def whole(rest: str):
        return F.when(F.col("forwards"), F.concat("half", rest)).otherwise(F.concat(F.reverse(rest), "half"))

    pairs = found.select("longer", "forwards", "near_n", whole("x").alias("word"), whole("y").alias("near"))
    # Words that share both halves are kept as found forwards.
    once = F.col("forwards") | (F.left("word", half) != F.left("near", half))
    return pairs.filter((F.greatest(F.char_length("word"), F.char_length("near")) == F.col("longer")) & once).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``, following forms to the last one; each step doubles the way gone.

    A form is several times as frequent as its word, so ways are short and have no circles.
    """
    at = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while not (ahead := at.alias("x").join(at.alias("y"), F.col("x.root") == F.col("y.word"))).isEmpty():
        further = ahead.select("x.word", F.col("y.root").alias("further"))
        at = stored(at.join(further, "word", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return at


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, text: str = "text",
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every word with its more usual spelling: ``word, form, root, n, n_near, form_n``.

    A word is a run of Latin letters of at least ``min_length`` that occurs at
    least ``min_count`` times. Its ``form`` is the most frequent word one edit
    apart (ties: first in code-point order) if that is at least ``ratio``
    (over 1) times as frequent, else null. ``root`` is the last word reached by
    following forms, or the word itself. ``n_near`` counts all words one edit
    apart. Null and empty texts have no words; other columns play no part.
    """
    words = stored(count_words(docs, min_length, min_count, text), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words, block_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= F.col("n") * ratio
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "forms")
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
