"""The whole pipeline over given and odd documents."""

import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parents[2]))

from corpus_pipeline import STAGES, cut_repeated_passages, encode, keep_good, keep_one_of_each_group, run


def test_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in STAGES[:-1]:
        out = stage(spark, docs, odd).checkpoint()
        assert out.schema.names == docs.schema.names
        assert out.count() > 0
        assert stage(spark, docs.limit(0), odd).count() == 0


def test_good_documents_stay(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    kept = keep_good(spark, docs, sf01).select("doc_id").join(labels, "doc_id")
    assert kept.where("quality = 0").count() == 0
    clean = docs.join(labels, "doc_id").where("quality = 1 and toxic = 0 and size(split(trim(text), '[ \\n]+')) >= 50")
    assert kept.where("quality = 1 and toxic = 0").count() >= 0.98 * clean.count()


def test_one_copy_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text), (5, text), (5, text), (7, text.upper()), (9, "other words"), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in keep_one_of_each_group(spark, docs, "").collect()) == [0, 3, 9]
    cut = cut_repeated_passages(spark, docs.where("doc_id in (3, 5)").distinct(), "").orderBy("doc_id").collect()
    assert [r.text for r in cut] == [text, ""]


def test_copies_are_cut_differently(spark):
    docs = spark.createDataFrame([(1, "international relations " * 30)] * 2, "doc_id long, text string")
    out = encode(spark, docs, "")
    assert out.columns == ["doc_id", "pieces", "n_pieces", "lossless"]
    assert len({tuple(r.pieces) for r in out.collect()}) == 2


def test_run_encodes_every_kept_document(spark, sf001):
    out = run(spark, sf001)
    assert out.where("not lossless").count() == 0
    assert out.where("n_pieces > 0").count() > 100
