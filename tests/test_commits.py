"""Runs that stop in the middle of a write leave folders without ``_SUCCESS``;
later runs must give the result of an uninterrupted one."""

import os
import shutil

import pytest

from edgeweave import sinks
from edgeweave.operators import degrees
from edgeweave.operators.components import connected_components
from edgeweave.plans import ingest
from edgeweave.plans import jobs as pj
from edgeweave.sources import tables as tb
from edgeweave.sources.edges import validate_edge_lines


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def stop_during_write(folder):
    """Leave ``folder`` as a stopped write does."""
    os.makedirs(os.path.join(folder, "_temporary", "0"))


@pytest.fixture()
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_upsert_after_a_stop_while_committing(spark, odd, tmp_path):
    edges, store = tb.follow_edges(spark, odd), str(tmp_path)
    ingest.upsert_follower_counts(edges, store, max_merges=50)
    whole = ingest.merged_batches(spark, store)
    assert len(whole) == 50
    # A stopped run leaves finished partitions in its staging folder, and nothing else.
    shutil.copytree(os.path.join(store, f"load_batch={whole[0]}"),
                    os.path.join(store, ".spark-staging-stopped", f"load_batch={whole[-1] + 1}"))
    found = ingest.upsert_follower_counts(edges, store)
    expected = rows(degrees.follower_counts(edges))
    assert rows(found.select("user_id", "followers")) == expected


def test_ingest_after_a_stop_while_committing(spark, odd, tmp_path):
    lines, table = tb.edge_lines(spark, odd), str(tmp_path / "stopped")
    stop_during_write(os.path.join(table, "loaded", "run=r0"))
    ingest.ingest_edge_files(lines, table)
    whole = str(tmp_path / "whole")
    ingest.ingest_edge_files(lines, whole)
    assert rows(ingest.read_edge_table(spark, table)) == rows(ingest.read_edge_table(spark, whole))


def test_kmeans_resume_after_a_stop_while_storing_a_round(spark, tmp_path):
    counts = spark.createDataFrame([(i, i * i % 97 + 1) for i in range(200)],
                                   "user_id long, followers long")
    start = [("c1", 1), ("c2", 20), ("c3", 90)]
    results = []
    for name in ("whole", "stopped"):
        out = str(tmp_path / name)
        pj._write_round(spark, out, 0, start, None)
        if name == "stopped":
            stop_during_write(os.path.join(out, "centroids", "1"))
        results.append(rows(pj.kmeans_resume(counts, out)))
    assert results[0] == results[1]


def test_validated_lines_are_stored_with_a_quarantine(spark, odd, tmp_path):
    lines, out = tb.edge_lines(spark, odd), str(tmp_path / "out")
    judged = ingest.write_validated(lines, out)
    assert rows(judged) == rows(validate_edge_lines(lines).select("line_id", "status", "src", "dst"))
    stored = spark.read.parquet(out)
    bad = stored.where("status != 'ok'").select("line_id", "file_name", "line_no", "line")
    assert rows(bad) == rows(lines.join(bad, "line_id", "left_semi").select(*bad.columns))
    assert bad.count() > 0 and stored.where("status = 'ok' and line is not null").count() == 0


def test_null_fields_stay_in_place(spark, tmp_path):
    row = spark.createDataFrame([(1, None, 3)], "a int, b int, c int")
    sinks.write_delimited(row, str(tmp_path / "a"))
    sinks.write_summary(row, str(tmp_path / "b"))
    assert [spark.read.text(str(tmp_path / p)).first()[0] for p in "ab"] == ["1,,3", "1,,3"]


def test_connected_components_of_chains_hubs_and_loops(spark):
    links = ([(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(50, 70)]
             + [(5, 5), (None, 7), (70, 69), (70, 69)])
    found = dict(rows(connected_components(spark.createDataFrame(links, "a long, b long"))))
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in (7, *range(50, 71))}}
