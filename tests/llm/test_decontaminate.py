"""Changed benchmark questions, made up for the test."""

import numpy as np

from edgeweave.llm import decontaminate
from edgeweave.plans.iterate import materialize


def pairs(spark, docs, items):
    found = decontaminate.contaminated(
        spark.createDataFrame([*enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    return sorted((r.doc_id, r.item_id) for r in found.collect())


def test_questions_that_differ_in_which_numbers_are_equal(spark):
    items = ["Tom buys 2 pens and 2 books today", "Tom buys 2 pens and 3 books today",
             "Tom buys 4 pens and 5 books today"]
    assert pairs(spark, items[:2], items) == [(0, 0), (0, 1), (1, 1)]


def test_names_at_the_start_of_a_sentence_may_change(spark):
    item = "Alice has 5 apples. Alice gives 2 apples to Bob. How many apples does Alice have left?"
    docs = [item.replace("Alice", "Carol"), item.replace("Alice", "Carol", 1), "Task: " + item,
            item.replace("How many apples does Alice have", "Where did the apples of Alice go")]
    assert pairs(spark, docs, [item]) == [(0, 0), (1, 0), (2, 0)]


def test_a_phrase_that_all_items_share_brings_no_pairs(spark):
    """Every item and document has the phrase; a document holds the item of its number,
    or, from 100 on, all but its last words."""
    rng = np.random.default_rng(8)
    phrase = "please read this short text and then answer"
    words = ["".join(rng.choice([*"bcdfglmnrst"], 7)) for _ in range(3000)]
    items = [f"{phrase} {' '.join(rng.choice(words, 20))}" for _ in range(200)]
    docs = [f"some words {item}" if i < 100 else f"some words {item[:len(phrase) + 60]}"
            for i, item in enumerate(items)]
    assert pairs(spark, docs, items) == [(i, i) for i in range(100)]

    def windows(texts, shared):
        return [(i, w, t) for i, t in enumerate(texts) for w in (*range(shared), *range(100 * i + 9, 100 * i + 15))]

    items = materialize(spark.createDataFrame(
        [(i, w, k % 10, 10) for k, (i, w, _) in enumerate(windows(["x"] * 50, 4))],
        "item_id long, window long, item_at int, count int"))
    seen = spark.createDataFrame([(i, w) for i, w, _ in windows(["x"] * 50, 4)], "row_key long, window long")
    found = decontaminate._pairs_to_compare(seen, items, 0.8).collect()
    assert sorted(map(tuple, found)) == [(i, i) for i in range(50)]
