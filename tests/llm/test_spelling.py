"""Spelling variants against brute force over small made-up vocabularies."""

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def vocabulary(seed, n, letters="abé", longest=9):
    r = random.Random(seed)
    return sorted({"".join(r.choice(letters) for _ in range(r.randint(1, longest))) for _ in range(n)})


def test_acceptor_is_minimal_and_accepts_just_its_words():
    words = ["", "tap", "taps", "top", "tops"]
    machine = spelling.Acceptor(words)
    assert len(machine.arcs) == 5
    read = [("", machine.start)]
    accepted = []
    while read:
        w, s = read.pop()
        accepted += [w] * machine.final[s]
        read += [(w + c, to) for c, to in machine.arcs[s].items()]
    assert sorted(accepted) == words


@pytest.mark.parametrize("seed", range(5))
def test_composition_gives_each_pair_once(seed):
    a, b = vocabulary(seed, 60), vocabulary(seed + 100, 60)
    found = list(spelling.one_edit_apart(spelling.Acceptor(a), spelling.Acceptor(b)))
    assert sorted(found) == sorted((x, y) for x in a for y in b if one_edit(x, y))


def test_long_runs_of_one_letter_take_linear_steps():
    words = ["a" * 5000, "a" * 5001, "a" * 4000 + "b" + "a" * 1000]
    machine = spelling.Acceptor(words)
    assert sorted(spelling.one_edit_apart(machine, machine)) == sorted((x, y) for x in words for y in words if one_edit(x, y))


@pytest.mark.parametrize("block_words", [3, 10_000])
def test_near_words_equal_brute_force(spark, block_words):
    words = vocabulary(7, 300, longest=7)
    df = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long").repartition(3)
    found = [tuple(x) for x in spelling.near_words(df, block_words).collect()]
    assert sorted(found) == sorted((x, y, j + 1) for x in words for j, y in enumerate(words) if one_edit(x, y))


def test_variants_equal_brute_force(spark):
    r = random.Random(3)
    words = vocabulary(11, 90, "aé", 7)
    texts = [" ".join(r.choices(words, [6.0 ** (i % 5) for i in range(len(words))], k=300)) for _ in range(20)]
    texts += [None, "", "...", "ABCD abcd Abcd1abcd", "É é"]
    df = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    found = {x.word: x for x in spelling.spelling_variants(df, min_length=4, min_count=3, ratio=4).collect()}
    low = {c: c + 32 for c in range(65, 91)}
    n = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(low)) if len(w) >= 4)
    n = {w: k for w, k in n.items() if k >= 3}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if n[v] >= 4 * n[w]}
    assert form and any(v in form for v in form.values())
    assert set(found) == set(n)
    for w, x in found.items():
        root = w
        while root in form:
            root = form[root]
        assert (x.form, x.root, x.n, x.n_near, x.form_n) == (form.get(w), root, n[w], len(near[w]), n.get(form.get(w)))


def test_an_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
