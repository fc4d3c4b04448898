"""Exact duplicates of very long texts."""

from edgeweave.llm.exact_dedup import exact_duplicates


def test_very_long_texts_take_time_in_proportion(spark):
    """Cutting each piece from the start of such a text would take many minutes."""
    docs = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "doc_id long, more int").selectExpr(
        "doc_id", "concat(repeat('some words of a very long text é ', 700000), repeat('x', more)) as text")
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(docs).collect()}
    assert found == {1: (1, 2), 2: (1, 2), 3: (3, 1)}
