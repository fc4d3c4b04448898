"""The rule ensemble on texts made up for these tests."""

import numpy as np
import pytest

from edgeweave.llm.quality_rules import STATISTICS, Rule, text_statistics, train, with_statistics

WORDS = "river stone garden window letter morning silver candle".split()


def made_up_rows(n, seed):
    """Plain sentences (1) and shouted ones full of symbols (0)."""
    rng = np.random.default_rng(seed)
    for i in range(n):
        text = " ".join(rng.choice(WORDS, rng.integers(5, 60))) + "."
        yield i, text if i % 3 else text.upper().replace(" ", " $$ "), int(i % 3 > 0)


@pytest.fixture(scope="module")
def model(spark):
    rows = list(made_up_rows(300, 1))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (5, None), (6, 7)],
                                   "doc_id long, quality int")
    return train(with_statistics(docs), labels)


def test_held_out_texts(spark, model):
    rows = list(made_up_rows(200, 2))
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t, _ in rows], "doc_id long, text string, words string, label int")
    found = {r.doc_id: r.score for r in with_statistics(docs).select("doc_id", model.score().alias("score")).collect()}
    assert all((found[i] >= 0.5) == bool(good) for i, _, good in rows)
    assert 0 < len(model.rules) < 60


def test_null_empty_and_very_long_texts(spark, model):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, " \n "), (2, "stone " * 1_000_000)],
                                 "doc_id long, text string")
    rows = with_statistics(docs).withColumn("score", model.score()).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert sorted(r.words for r in rows) == [0, 0, 0, 1_000_000]
    assert with_statistics(docs.limit(0)).count() == 0


def test_one_class_or_no_labels(spark):
    stats = with_statistics(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string"))
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert stats.select(train(stats, labels).score().alias("s")).first().s > 0.99
    assert stats.select(train(stats, labels.limit(0)).score().alias("s")).first().s == 0.5


def test_statistics_and_rules(spark):
    found = dict(zip(STATISTICS, text_statistics("AB ab ab 12!\n\nAB ab ab 12!\n#".encode())))
    assert found["words"] == 9 and found["lines"] == 3
    assert found["distinct_words"] == pytest.approx(4 / 9)
    assert found["repeated_words"] == pytest.approx(2 / 9)
    assert found["capitals"] == pytest.approx(4 / 12)
    assert found["symbols"] == pytest.approx(1 / 19)
    rule = Rule(()).also("words", 2, 9).also("words", 3, float("inf")).also("lines", -float("inf"), 1)
    assert str(rule) == "lines <= 1 AND words > 3 AND words <= 9"
    held = spark.createDataFrame([(3.0, 1.0), (4.0, 1.0), (9.0, 2.0), (9.0, 1.0)], "words double, lines double")
    assert [r[0] for r in held.select(rule.column()).collect()] == [0, 1, 0, 1]
