"""Stages of the corpus pipeline on small rows made up for the test."""

import os

import numpy as np

import corpus_pipeline


def test_documents_stay_if_no_language_can_be_learned(spark):
    rows = [(1, None, "A clean text."), (2, None, "Otro texto."), (3, None, None), (4, None, "1 2 3")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_each_stage_keeps_the_right_documents(spark, tmp_path):
    rng = np.random.default_rng(3)
    vocabulary = ["".join(rng.choice([*"abcdefghijklmnop"], 6)) for _ in range(5000)]
    prose = [" ".join(rng.choice(vocabulary, 3000)) for _ in range(3)]
    question = "How many wooden boxes does a worker need to store forty old maps safely?"
    texts = {1: prose[0], 2: prose[0].replace(" ", "\n", 5), 3: prose[1], 4: prose[1] + " end",
             5: f"{prose[2]} {question}", 6: "12 34", 7: None, 8: "", 9: "A short clean text."}
    rows = [(i, t, "en" if i % 2 else "fr", 0.5, "mine", f"key {i}") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, "
                                       "lang_pred string, _row_key string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        path = os.path.join(tmp_path, f"stage{len(kept)}")
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 3, 4, 5, 9], [1, 3, 4, 5, 9], [1, 3, 5, 9], [1, 3, 9]]
    assert all((r.score, r.lang_pred, r._row_key) == (0.5, "mine", f"key {r.doc_id}")
               for r in docs.collect())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {1, 3, 9}
