"""Near-duplicate embeddings against all pairs of small made-up vectors."""

import numpy as np
import pytest

from ledgerlens.llm import caps

SCHEMA = "vec_id long, embedding array<float>, node string, filter long"


def clusters(seed, dim, sizes, spread):
    r = np.random.default_rng(seed)
    centres = caps.unit(r.normal(size=(len(sizes), dim)))
    return np.concatenate([c + spread * r.normal(size=(n, dim)) / np.sqrt(dim) for c, n in zip(centres, sizes, strict=True)]).astype(np.float32)


def brute_force(ids, vectors, cosine):
    m = caps.unit(np.array(vectors, dtype=np.float64))
    linked = m @ m.T >= cosine
    np.fill_diagonal(linked, False)
    group = list(range(len(ids)))
    for i, j in zip(*np.nonzero(linked), strict=True):
        old, new = max(group[i], group[j]), min(group[i], group[j])
        group = [new if g == old else g for g in group]
    least = {g: min(x for x, h in zip(ids, group, strict=True) if h == g) for g in group}
    return {x: (int(n), least[g]) for x, n, g in zip(ids, linked.sum(axis=1), group, strict=True)}


@pytest.mark.parametrize("dim,spread", [(24, 0.2), (3, 0.05), (1, 0.1)])
def test_links_equal_all_pairs(spark, dim, spread):
    vectors = clusters(dim, dim, [1] * 60 + [2] * 15 + [40], spread)
    vectors = np.concatenate([vectors, vectors[:5], vectors[-1:], vectors[-1:] * 1e-30])
    ids = np.random.default_rng(1).permutation(len(vectors)) * 3
    df = spark.createDataFrame([(int(i), v.tolist(), "clash", 1) for i, v in zip(ids, vectors, strict=True)], SCHEMA).repartition(4)
    found = {x.vec_id: (x.n_links, x.component_id) for x in caps.near_duplicates(df, miss=1e-6).collect()}
    assert found == brute_force(ids.tolist(), vectors, 0.95)


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (6, [None, 1.0]),
            (None, [1.0, 2.0]), (9, [1.0, 2.0]), (8, [2.0, 4.0]), (10, [3.0]), (11, [3.0, 0.0])]
    df = spark.createDataFrame([(i, v, "", 0) for i, v in rows], SCHEMA)
    found = sorted((x.vec_id or 0, x.n_links, x.component_id, x.kept) for x in caps.near_duplicates(df).collect())
    assert found == [(0, 2, 8, False), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True),
                     (6, 0, 6, True), (6, 0, 6, True), (8, 2, 8, True), (9, 2, 8, False), (10, 1, 10, True), (11, 1, 10, False)]
    assert caps.near_duplicates(df.limit(0)).count() == 0


def test_few_pairs_at_the_required_cosine_share_no_filter():
    r = np.random.default_rng(5)
    a = caps.unit(r.normal(size=(3000, 32)))
    b = r.normal(size=a.shape)
    b = 0.95 * a + np.sqrt(1 - 0.95 ** 2) * caps.unit(b - (a * b).sum(axis=1)[:, None] * a)
    least = caps.threshold(caps.ProductCode(32, 300, 0), 0.95, 0.02 ** (1 / caps.CODES))
    met = np.zeros(3000, dtype=bool)
    for k in range(caps.CODES):
        code = caps.ProductCode(32, 300, k)
        (i, f), (j, g) = code.passed(a, least), code.passed(b, least)
        met[np.intersect1d(i * 90_000 + f, j * 90_000 + g) // 90_000] = True
    assert met.mean() > 0.96
