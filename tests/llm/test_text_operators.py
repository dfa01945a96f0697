"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (contamination, fingerprints, lines, packing, passages, queries, resampling, simhash,
                            token_files, toxicity, warc)
from ledgerlens.llm.shared import new_folder
from ledgerlens.llm.tokens import TextEncoder

SCHEMA = "doc_id long, text string, n_lines long, key string"
WORDS = [a + b for a in ("ba", "ke", "lu", "mo", "ti", "sa") for b in ("ra", "no", "vi", "pe", "du", "go")]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Odd texts invented for the tests: null, empty, blank, long, repeated, with special strings and line breaks."""
    base = prose(1, 80)
    return [None, "", " \t\n ", "one", "É don't <|endoftext|> <|EndOfText|> x\r\ny.", base, base, base.replace(" ", "  ").upper(),
            base + " " + prose(2, 3), prose(3, 9000), "a" * 5000, "Shared LINE \nown 1\n\n", " shared line\nown 2", "shared line\t\nown 1"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, 7, "k") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = TextEncoder(queries.vocabulary()).tokenizer
    return {i * 3: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_byte_codes_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 3, 4], dtype=np.uint32)
    for n in range(len(values) + 1):
        assert token_files.unpack_values(*token_files.pack_values(values[:n]), n).tolist() == values[:n].tolist()


def test_token_files_hold_every_document_in_order(spark, docs, empty, ids):
    files = token_files.write_token_files(docs, new_folder(spark, "t"), queries.vocabulary(), end_id=1)
    rows = sorted(token_files.read_token_files(files).collect())
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {k: [*v, 1] for k, v in ids.items()}
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    none = token_files.write_token_files(empty, new_folder(spark, "t"), queries.vocabulary(), end_id=1)
    assert token_files.read_token_files(none).count() == 0


def test_packing_uses_each_token_once(docs, empty, ids):
    rows = packing.pack(docs, queries.vocabulary(), end_id=2, length=256).collect()
    for d, want in ids.items():
        own = sorted((r for r in rows if r.doc_id == d), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*want, 2]
    for s in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset)
        total = sum(r.length for r in own)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert total <= 256 and total & (total - 1) == 0
    assert packing.pack(empty, queries.vocabulary(), end_id=2).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_key(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("distance,crowded", [(4, 20_000), (4, 2), (3, 20_000), (0, 20_000)])
def test_simhash_links_equal_brute_force(spark, distance, crowded):
    r = random.Random(distance)
    base = [r.getrandbits(64) for _ in range(15)] + [0]
    prints = sorted({b ^ sum(1 << k for k in r.sample(range(64), r.randint(0, 7))) for b in base for _ in range(12)})
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(f, i) for i, f in enumerate(signed)], "fingerprint long, node long")

    def classes(pairs):
        group = {i: {i} for i in range(len(prints))}
        for a, b in pairs:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
        return {frozenset(g) for g in group.values()}

    want = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= distance]
    assert classes([tuple(x) for x in simhash.links(df, distance, crowded).collect()]) == classes(want)


def test_simhash_links_are_not_broadcast(spark, capsys):
    prints = spark.range(1000).selectExpr("xxhash64(id) as fingerprint", "id as node")
    simhash.links(prints, 4).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_simhash_probes_are_few():
    # Hundreds of probes for each fingerprint would only pay off for billions of them.
    assert [simhash.partition_count(n, 4) for n in (1000, 1_000_000, 50_000_000)] == [5, 5, 3]


def test_near_duplicates_name_the_smallest_id(docs, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {found[d].component_id for d in (0, 3, 6)} == {0} and found[0].fingerprint == 0
    assert {found[d].component_id for d in (15, 18, 21)} == {15}
    assert simhash.near_duplicates(empty).count() == 0


def test_common_lines_equal_brute_force(docs, empty, texts):
    low = {c: c + 32 for c in range(65, 91)}
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").translate(low)
    held = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    rows = {r.doc_id: r for r in lines.drop_common_lines(docs, common=3).collect()}
    assert any(r.n_dropped for r in rows.values())
    for i, t in enumerate(texts):
        split = (t or "").split("\n")
        kept = [x for x in split if not key(x) or held[key(x)] < 3]
        assert (rows[i * 3].text, rows[i * 3].n_lines, rows[i * 3].n_dropped) == ("\n".join(kept), len(split), len(split) - len(kept))
    assert lines.drop_common_lines(empty).count() == 0


def test_line_runs_are_merged_by_level(spark):
    runs = lines.LineRuns(spark, common=3, fanout=2)
    for _ in range(5):
        runs.add(spark.createDataFrame([(1, 1), (2, 2)], "a long, b long"))
    assert [len(x) for x in runs.levels] == [1, 0, 1]
    assert sorted(runs.common_lines().collect()) == [(1, 1), (2, 2)]


def test_contamination_equals_brute_force(spark, docs, empty, texts):
    item = " ".join(texts[5].split()[20:45])
    bench = [(1, item), (2, "lura KENO"), (3, None), (None, item), (4, "nowhere to be found"), (10, item.upper() + "!")]
    benchmark = spark.createDataFrame(bench, "item_id long, text string")
    pattern, low = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), {c: c + 32 for c in range(65, 91)}
    split = lambda t: pattern.findall((t or "").translate(low))
    rows = {r.doc_id: r for r in contamination.find_contamination(docs, benchmark).collect()}
    for i, t in enumerate(texts):
        words, hit, items = split(t), set(), set()
        for k, text in bench:
            own = split(text)
            n = min(10, len(own))
            windows = {tuple(own[a:a + n]) for a in range(len(own) - n + 1)} if n else set()
            for a in range(len(words) - n + 1):
                if tuple(words[a:a + n]) in windows:
                    hit.update(range(a, a + n))
                    items |= {str(k)} if k is not None else set()
        r = rows[i * 3]
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(items))
    assert contamination.find_contamination(empty, benchmark).count() == 0
    assert contamination.find_contamination(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_archives_round_trip(spark):
    html = ["<p>" + "é" * 200, None, "", "short", "short", "<p>" + "é" * 200, "x\r\n\r\n" * 5000]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://h/{i}\n", h, 1) for i, h in enumerate(html)],
                                  "page_id long, url string, html string, digest int")
    files = warc.write_archives(warc.payload_chunks(pages, chunk=1000), new_folder(spark, "w"))
    rows = warc.read_archives(files).collect()
    for i, h in enumerate(html):
        own = sorted((r for r in rows if r.page_id == i), key=lambda r: r.chunk)
        data = (h or "").encode()
        assert own[-1].last and own[-1].digest == hashlib.sha256(data).hexdigest() and own[-1].payload_bytes == len(data)
        assert (own[-1].record_type, own[-1].refers_to) == (("revisit", 0) if i == 5 else ("response", None))
        assert i == 5 or b"".join(r.data for r in own) == data
    assert warc.read_archives(warc.write_archives(warc.payload_chunks(pages.limit(0)), new_folder(spark, "w"))).count() == 0


def test_long_payloads_are_read_in_chunks(tmp_path, spark):
    pages = spark.createDataFrame([(1, "u", "z" * 5000)], "page_id long, url string, html string")
    path = warc.write_archives(warc.payload_chunks(pages), new_folder(spark, "w")).first()["path"]
    fs, inner = warc.file_system(path)
    with fs.open_input_stream(inner) as stream:
        sizes = [len(r[7]) for r in warc.read_records(stream, chunk=2000)]
    assert sizes == [2000, 2000, 1000]


def test_toxicity_on_held_out_documents(spark, data_root):
    rows = queries.toxicity_scores(spark, os.path.join(data_root, "sf0.1")).filter("held_out").join(
        spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet")), "doc_id").select("score", "toxic").toPandas()
    rank, toxic = rows["score"].rank(), rows["toxic"] == 1
    area = (rank[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.93
    assert ((rows["score"] >= 0.5) & ~toxic).sum() < 0.04 * (~toxic).sum()


def test_toxicity_of_odd_rows(docs, empty, texts):
    rows = docs.selectExpr("doc_id", "0 as toxic")
    model = toxicity.train(docs, rows)
    assert {r.score < 0.5 for r in toxicity.score(docs, model).collect()} == {True}
    assert toxicity.score(empty, model).count() == 0
    model = toxicity.ToxicityModel(np.ones(toxicity.BUCKETS), 0.0)
    each = [float(model.scores(pa.array([t], pa.string()))[0]) for t in texts]
    assert np.allclose(model.scores(pa.array(texts)), each)


def test_edited_texts_and_fingerprints(docs, empty, texts):
    rows = {r.doc_id: r for r in fingerprints.edited_pairs(docs).collect()}
    plain = [t or "" for t in texts]
    for i, t in enumerate(plain):
        cut = len(t) // 4
        edited = t[:len(t) - cut] + plain[(i + 1) % len(plain)][:cut]
        assert (rows[i * 3].n_chars, rows[i * 3].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[15].fingerprint == rows[18].fingerprint and rows[15].near_next == 1.0
    assert fingerprints.edited_pairs(empty).count() == 0


def test_signatures_estimate_jaccard():
    a, b = np.arange(900, dtype=np.uint64) * 977, np.arange(100, 1000, dtype=np.uint64) * 977
    assert abs(fingerprints.likeness(fingerprints.signature(a), fingerprints.signature(b)) - 0.8) < 0.2


def test_similar_documents_share_a_class(docs, empty):
    found = {r.doc_id: r.class_id for r in fingerprints.similar_documents(docs).collect()}
    assert {found[d] for d in (15, 18, 21, 24)} == {15} and found[27] == 27 and found[0] == found[3] == 0
    assert fingerprints.similar_documents(empty).count() == 0


def test_resampling_prefers_the_target(spark, empty):
    rows = [(i, prose(i, 60) if i % 2 else " ".join(f"junk{j % 7}" for j in range(60))) for i in range(60)] + [(98, None), (99, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id for r in resampling.resample(df, df.filter("doc_id in (1, 3, 5, 7, 9, 11)"), share=0.5).collect()}
    # The noise may let a single unlikely document through.
    assert len(kept) == 31 and len(kept & set(range(1, 60, 2))) >= 28
    assert resampling.resample(empty, df, share=0.5).count() == 0


def test_largest_values_with_ties(spark):
    values = [-5.5, -1e9, 3.0, 3.0, 0.0, 1e9, 2.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in range(1, len(values) + 1):
        bound = sorted(values, reverse=True)[k - 1]
        assert sorted(r.v for r in df.filter(resampling.largest(df, "v", k)).collect()) == sorted(v for v in values if v >= bound)


def test_compact_windows_cover_every_long_subsequence():
    values = np.random.default_rng(0).permutation(60)
    windows = passages.compact_windows(values, 10)
    for i in range(60):
        for j in range(i + 9, 60):
            at = i + int(values[i:j + 1].argmin())
            assert sum(left <= i and p == at and j <= right for left, p, right in windows) == 1


def test_repeated_passages_are_found(spark, empty):
    shared = prose(100, 70).split()
    near = [*shared[:30], "changed", *shared[31:]]
    rows = [(i, prose(i, 200) + " " + " ".join(near if i == 3 else shared) + " " + prose(50 + i, 100)) for i in range(4)]
    rows += [(10, prose(10, 400)), (11, " ".join(shared[:30])), (12, None), (None, " ".join(shared))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_passages(df).collect()
    assert {r.doc_id for r in found} == {1, 2, 3}
    assert all((d, 0) in {(r.doc_id, r.other_id) for r in found} for d in (1, 2, 3)) and all(r.other_id < r.doc_id for r in found)
    assert all(r.similarity >= 0.8 and abs(r.start - 200) <= 5 and 60 <= r.n_words <= 80 for r in found)
    assert passages.repeated_passages(empty).count() == 0


def test_each_shared_passage_is_a_span_of_its_own():
    p, q = prose(200, 100), prose(201, 100)
    later = fingerprints.shingle_hashes(" ".join([p, prose(202, 10), q]))
    hits = lambda other: [(i, int(np.flatnonzero(other == later[i])[0])) for i in (20, 70, 130, 180)]
    for other, at in ((" ".join([p, prose(203, 500), q]), (0, 600)), (" ".join([q, prose(204, 30), p]), (130, 0))):
        other = fingerprints.shingle_hashes(other)
        assert passages.similar_spans(later, other, hits(other)) == [(0, 96, at[0], 96, 1.0), (110, 96, at[1], 96, 1.0)]


def test_a_passage_with_a_changed_or_added_word_is_one_span():
    words = prose(205, 56).split()
    a = fingerprints.shingle_hashes(" ".join(words))
    for middle in (["changed"], ["added", words[28]]):
        b = fingerprints.shingle_hashes(" ".join([*words[:28], *middle, *words[29:]]))
        for hit in ((3, 3), (50, 49 + len(middle))):
            assert [x[:2] for x in passages.similar_spans(a, b, [hit])] == [(0, 52)]


def test_passages_the_first_document_lacks_are_found(spark):
    # Documents 2k and 2k + 1 share 60 words, and document 0 has 40 of them.
    shared = {k: prose(300 + k, 60) for k in range(1, 13)}
    rows = [(0, " ".join(prose(400 + k, 60) + " " + " ".join(x.split()[10:50]) for k, x in shared.items()))]
    rows += [(2 * k + i, f"{prose(500 + 2 * k + i, 80)} {x} {prose(600 + 2 * k + i, 80)}") for k, x in shared.items() for i in (0, 1)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(2 * k + 1, 2 * k) for k in shared}


def test_passages_at_the_required_similarity_are_found(spark):
    rows = []
    for k in range(150):
        words = prose(1000 + k, 90).split()
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join("changed" if i in (30, 60) else w for i, w in enumerate(words)))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(2 * k + 1, 2 * k) for k in range(150)}


def test_documents_that_share_a_passage_are_in_one_class(spark):
    # Document 0 explains the middle of document 9, which document 20 has too little of: 20 shares its passage with 9 only.
    a, b = prose(700, 60).split(), prose(701, 60).split()
    rows = [(0, " ".join([*a, *b[:25], *prose(702, 80).split()])), (9, " ".join([*prose(703, 70).split(), *a, *b])),
            (20, " ".join([*prose(704, 70).split(), *a[-30:], *b[:30], *prose(705, 70).split()])), (21, prose(706, 90)), (30, prose(706, 90))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id, r.class_id) for r in found} >= {(9, 0, 0), (20, 9, 0), (30, 21, 21)}


def test_every_pair_that_shares_a_passage_is_in_one_class(spark):
    # Overlapping pieces of one long text, some of them with a changed word, between words of their own.
    base, r, rows = prose(710, 400).split(), random.Random(3), []
    for k in range(60):
        at, n = r.randrange(340), r.randrange(30, 90)
        piece = base[at:at + n]
        piece[r.randrange(len(piece))] = f"own{k}"
        rows.append((k, " ".join([*prose(720 + k, 30).split(), *piece, *prose(800 + k, 30).split()])))
    hashes = {k: fingerprints.shingle_hashes(t) for k, t in rows}
    links = [(i, j) for i in hashes for j in range(i) if passages.similar_spans(hashes[i], hashes[j], [
        (int(p), int(q)) for p, q in zip(*np.nonzero(hashes[i][:, None] == hashes[j]), strict=True)])]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = {r.doc_id: r.class_id for r in found} | {r.other_id: r.class_id for r in found}
    assert len(links) > 20 and all(classes[i] == classes[j] for i, j in links)


def test_windows_overlap_only_with_room_for_a_passage(spark):
    window = "named_struct('key', {}L, 'at', {}, 'left', {}, 'right', {}, 'other_at', {}, 'other_left', {}, 'other_right', {})"
    one = window.format(8, 50, 0, 99, 150, 100, 199)
    others = {window.format(9, 60, 40, 120, 160, 140, 220): True, window.format(9, 90, 70, 160, 190, 170, 260): False,
              window.format(9, 60, 40, 120, 460, 440, 520): False, window.format(16, 60, 40, 120, 160, 140, 220): False}
    for other, want in others.items():
        row = spark.range(1).selectExpr(f"{one} as x", f"{other} as y")
        assert row.select(passages._overlap(F.col("x"), F.col("y"), 46)).first()[0] is want


def test_band_members_all_meet(spark):
    members = spark.createDataFrame([(i, 100, 0, 7) for i in range(9)] + [(20, 50, 0, 7), (21, 100, 1, 7)], "node long, n int, band int, value long")
    for block in (2, 100):
        found = [tuple(r) for r in fingerprints.band_pairs(members, 0.8, block).collect()]
        assert sorted(found) == [(i, j) for i in range(9) for j in range(i)]


def test_similar_documents_in_mixed_bands_are_linked(spark):
    base, r, rows = prose(700, 200).split(), random.Random(7), []
    for k in range(40):
        own = list(base)
        for i in r.sample(range(200), 4):
            own[i] = f"own{k}"
        rows += [(k, " ".join(own)), (100 + k, " ".join([*own[:100], "changed", *own[101:]]))]
    found = {x.doc_id: x.class_id for x in fingerprints.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[k] == found[100 + k] for k in range(40)) and len(set(found.values())) > 1


def test_extra_columns_with_any_name_are_kept(spark):
    # Names that the operators use themselves.
    extra = ["_id", "_t", "_u", "t", "u", "a", "b", "key_1", "_key_1", "salt", "batch"]
    rows = [(i, f"shared line\nown {i}", *[i] * len(extra)) for i in range(12)]
    df = spark.createDataFrame(rows, ["doc_id", "text", *extra])
    found = lines.drop_common_lines(df, common=10).collect()
    assert sorted(found) == [(i, f"own {i}", *[i] * len(extra), 2, 1) for i in range(12)]
    assert resampling.resample(df, df.filter("doc_id < 6"), share=0.5).count() == 6
