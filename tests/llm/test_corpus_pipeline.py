"""The whole preparation on a small made-up corpus."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.piece_tokenizer import piece_encoder, read_model


def test_stages(spark, tmp_path):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("aeinorstl", k=rng.randint(2, 8))) for _ in range(600)]
    prose = lambda n=120: " ".join(rng.choices(vocabulary, k=n)) + "."
    junk = lambda: " ".join(w.upper() + "!!###" for w in rng.choices(vocabulary, k=120))
    item = prose(40)
    rows = [(i, junk() if i % 5 == 0 else prose(), "en", "a") for i in range(300)]
    rows += [(400 + i, rows[1][1] + " more", "en", "b") for i in range(3)]             # near copies of document 1
    rows += [(410, prose() + "\n" + item, "en", "b"), (411, prose() + " write to me.x@example.com", None, None)]
    rows += [(None, prose(), "en", "a"), (2, rows[2][1], "en", "a"), (500, None, "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 != 0), 0) for i in range(300)] + [(500, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in out]
    assert sorted(i for i in ids if i is not None and i < 400) == [i for i in range(300) if i % 5]
    assert ids.count(None) == 1 and set(ids) & {400, 401, 402, 410} == set() and 411 in ids
    assert all(r.same_text for r in out)
    text = piece_encoder(read_model()).decode(next(list(r.ids) for r in out if r.doc_id == 411))
    assert text == rows[304][1].replace("me.x@example.com", "[EMAIL]")


def test_texts_with_one_id_or_none_stay_apart(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choices("aeinorstl", k=6)) for _ in range(60))
    item, texts = prose(), [prose() for _ in range(6)]
    rows = [(None, t) for t in texts[:3]] + [(7, t) for t in texts[3:]] + [(None, texts[0]), (7, texts[1]), (None, item), (7, item + " end")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pairs = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    assert pairs(once) == sorted([(None, texts[0]), (7, texts[1]), (None, texts[2]), *((7, t) for t in texts[3:]), (7, item + " end")], key=repr)
    assert pairs(corpus_pipeline.drop_benchmark_documents(spark, docs, str(tmp_path))) == sorted(rows[:8], key=repr)


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
