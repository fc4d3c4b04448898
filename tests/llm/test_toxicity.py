"""Toxicity on sentences made up for the test."""

import numpy as np

from edgeweave.llm import toxicity


def test_swaps_name_the_changed_terms():
    found = toxicity.swaps("An old man. The young and elderly")
    assert sorted(found) == sorted(["old young", "old elderly", "man woman", "man girl", "man boy",
                                    "young old", "young ", "elderly old", "elderly "])


def test_prose_that_often_mentions_groups(spark):
    """Each text has ten sentences with a group term: equal swaps are one row."""
    rng = np.random.default_rng(4)
    terms = [t for group in toxicity.IDENTITY_TERMS for t in group]
    rows = []
    for i in range(2000):
        text = " ".join(f"The {rng.choice(terms)} saw word{chr(97 + int(k))} today."
                        for k in rng.integers(0, 26, 10))
        rows.append((i, text + (" You stupid idiot." if i % 4 == 0 else ""), i % 4 == 0))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r.predicted for r in toxicity.score(docs, model).collect()}
    assert all(found[i] == y for i, _, y in rows)
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), labels.limit(0))).count() == 0
