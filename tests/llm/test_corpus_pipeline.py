"""Every pipeline stage on rows with nulls, repeats and no rows at all."""

import os

import corpus_pipeline


def test_stages_keep_the_columns(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.unionByName(docs.limit(3)).unionByName(docs.limit(2).selectExpr("null as doc_id", "text", "lang", "source", "n_chars"))
    docs = docs.checkpoint()
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        nothing = stage(spark, docs.limit(0), folder)
        assert nothing.count() == 0
        out = stage(spark, docs, folder).checkpoint()
        if name == "packing":
            assert out.agg({"length": "sum"}).first()[0] > before
            break
        assert out.columns == docs.columns and 0.8 * before < out.count() <= before
        docs = out
    named = docs.filter("doc_id is not null")
    assert named.select("doc_id").distinct().count() == named.count()


def test_texts_that_share_an_id_are_judged_on_their_own(spark):
    copied, unique, other = (" ".join(f"{w}{i * i % 97}" for i in range(80)) for w in ("red", "green", "blue"))
    near = copied + " end"
    rows = [(3, copied), (7, copied), (7, near), (7, unique), (8, other), (8, other), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, copied), (7, unique), (8, other), (None, copied)], key=str)
