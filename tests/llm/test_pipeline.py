"""All stages of the corpus pipeline on small tables. All documents are made up for the tests."""

import random

import pytest

import corpus_pipeline

EXTRA = "size int, target string, _key int, _runs string, _words int, `a.b` int, tags map<string,int>"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}"


@pytest.fixture()
def folder(spark, scratch):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    rows = [(k, t, "en", "ab"[k % 2], len(t or ""), k, f"t{k}", k, f"r{k}", k, k, {"k": k}) for k, t in enumerate([*texts, texts[0], None, ""])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_columns_stay_with_their_rows_through_all_stages(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} <= set(range(40)) and len({r["doc_id"] for r in rows}) > 20
    for r in rows:
        k = r["doc_id"]
        assert (r["size"], r["target"], r["_key"], r["_runs"], r["_words"], r["a.b"], r["tags"]) == (k, f"t{k}", k, f"r{k}", k, k, {"k": k})
        assert r["decoded"] == r["text"] and r["n_pieces"] == len(r["piece_ids"])


def test_no_documents_pass_all_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.collect() == []
