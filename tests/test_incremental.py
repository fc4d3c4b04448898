"""Reruns, restarts and any split into runs or micro-batches give the same
result as one batch computation."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from edgeweave.operators import degrees
from edgeweave.plans import ingest
from edgeweave.plans import jobs as pj
from edgeweave.plans import pagerank as pr
from edgeweave.sources import tables as tb
from edgeweave.sources.edges import validate_edge_lines
from edgeweave.streaming import counts as sc
from edgeweave.streaming import io
from edgeweave.streaming.io import edge_stream, line_stream


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="edgeweave-test-")


def split_table(df, path, parts):
    """Write a table as several files, in a fixed order of batches."""
    batched = df.withColumn("__p", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        (batched.where(F.col("__p") == i).drop("__p").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(path, f"part={i}")))


def test_edge_ingest_runs_and_reruns(spark, data_dir, folder):
    lines = tb.edge_lines(spark, os.path.join(data_dir, "odd"))
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    table = os.path.join(folder, "table")
    ingest.ingest_edge_files(lines, table, files[: len(files) // 2])
    ingest.ingest_edge_files(lines, table, files[: len(files) // 2])   # rerun: nothing new
    ingest.ingest_edge_files(lines, table)
    ingest.ingest_edge_files(lines, table)
    expected = (validate_edge_lines(lines).where(F.col("status") == "ok")
                .select("line_id", "file_name", "src", "dst"))
    assert rows(ingest.read_edge_table(spark, table)) == rows(expected)
    rejected = validate_edge_lines(lines).where(F.col("status") != "ok").count()
    assert ingest.read_quarantine(spark, table).count() == rejected


def test_upsert_batch_by_batch_resume_and_rerun(spark, data_dir, folder):
    edges = tb.follow_edges(spark, os.path.join(data_dir, "sf0.001")).where(F.col("load_batch") < 12)
    store = os.path.join(folder, "counts")
    ingest.upsert_follower_counts(edges, store, max_merges=5)   # stops early
    assert ingest.merged_batches(spark, store) == [0, 1, 2, 3, 4]
    ingest.upsert_follower_counts(edges, store)                 # resumes
    table = ingest.upsert_follower_counts(edges, store)         # rerun
    expected = (edges.where(F.col("dst").isNotNull()).groupBy(F.col("dst").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("followers"), F.max("load_batch").alias("last_batch")))
    assert rows(table) == rows(expected)
    other = ingest.upsert_follower_counts(edges, os.path.join(folder, "catchup"))
    assert rows(other) == rows(expected)


@pytest.mark.parametrize("stop_after", [0, 3, 10])
def test_pagerank_resumes_to_the_same_ranks(spark, data_dir, folder, stop_after):
    edges = tb.edges(spark, os.path.join(data_dir, "sf0.001"))
    store = os.path.join(folder, "ranks")
    pr.pagerank_resumable(edges, store, 10, stop_after=stop_after)
    resumed = dict(pr.pagerank_resumable(edges, store, 10).ranks.collect())
    straight = dict(pr.pagerank(edges, 10).ranks.collect())
    assert resumed.keys() == straight.keys()
    assert all(abs(resumed[k] - straight[k]) <= 1e-12 for k in straight)
    assert pr.last_stored_round(spark, store) == 10


def test_kmeans_resume_after_every_round(spark, data_dir, folder):
    lines = tb.edge_lines(spark, os.path.join(data_dir, "sf0.001"))
    full = os.path.join(folder, "full")
    final = rows(pj.kmeans_job(lines, full))
    counts = spark.read.text(os.path.join(full, "counts"))
    counts = counts.select(F.split("value", ",")[0].cast("long").alias("user_id"),
                           F.split("value", ",")[1].cast("long").alias("followers"))
    last = pj.last_stored_round(spark, full)
    for r in range(0, last + 1):
        part = os.path.join(folder, f"stop{r}")
        for i in range(0, r + 1):
            src = spark.read.text(os.path.join(full, "centroids", str(i)))
            src.write.mode("overwrite").text(os.path.join(part, "centroids", str(i)))
            if i >= 1:
                sse = spark.read.text(os.path.join(full, "sse", str(i)))
                sse.write.mode("overwrite").text(os.path.join(part, "sse", str(i)))
        assert rows(pj.kmeans_resume(counts, part)) == final, f"stopped after round {r}"


@pytest.mark.parametrize("full_every", [2, 50])
def test_streams_survive_restart_and_any_split(spark, data_dir, folder, monkeypatch, full_every):
    monkeypatch.setattr(io, "FULL_EVERY", full_every)
    edges = tb.follow_edges(spark, os.path.join(data_dir, "odd"))
    src = os.path.join(folder, "edges")
    split_table(edges, src, 4)
    sink, ckpt = os.path.join(folder, "sink"), os.path.join(folder, "ckpt")
    dsink, dckpt = os.path.join(folder, "dsink"), os.path.join(folder, "dckpt")
    paths = os.path.join(folder, "paths")
    for _ in range(2):   # the second start finds nothing new and changes nothing
        sc.follower_counts_stream(edge_stream(spark, src, max_files_per_trigger=1), sink, ckpt)
        sc.degrees_stream(edge_stream(spark, src, max_files_per_trigger=1), dsink, dckpt, paths)
    assert rows(sc.read_follower_counts(spark, sink)) == rows(degrees.follower_counts(edges))
    assert rows(sc.read_degrees(spark, dsink)) == rows(degrees.degrees(edges))
    assert rows(sc.read_two_hop_count(spark, paths)) == rows(degrees.two_hop_count(edges))
    running = [r["paths"] for r in spark.read.parquet(paths).orderBy("batch_id").collect()]
    assert running == sorted(running) and len(running) == 4


def test_line_validation_stream_lands_each_line_once(spark, data_dir, folder):
    lines = tb.edge_lines(spark, os.path.join(data_dir, "odd"))
    src = os.path.join(folder, "lines")
    split_table(lines, src, 3)
    ok, bad, ckpt = (os.path.join(folder, n) for n in ("ok", "bad", "ckpt"))
    sc.edge_line_validation_stream(line_stream(spark, src, 1), ok, bad, ckpt)
    sc.edge_line_validation_stream(line_stream(spark, src, 1), ok, bad, ckpt)
    got = rows(sc.read_validation(spark, ok, bad))
    assert got == rows(validate_edge_lines(lines).select("line_id", "status", "src", "dst"))


@pytest.mark.parametrize("full_every", [2, 50])
def test_distinct_edge_and_daily_streams_over_batches_and_restarts(spark, folder, monkeypatch,
                                                                   full_every):
    monkeypatch.setattr(io, "FULL_EVERY", full_every)
    day = datetime.datetime(2024, 3, 1, 23, 30)
    later = day + datetime.timedelta(hours=1)
    schema = "src long, dst long, followed_at timestamp, loaded_at timestamp, load_batch int"
    batches = [[(1, 2, later, later, 1), (1, 2, None, later, 1), (3, 2, day, later, 1)],
               [(1, 2, day, day, 2), (None, 4, day, day, 2)],    # a late row of an earlier day
               [(3, 4, later, later, 3)]]
    src = os.path.join(folder, "edges")
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{src}/part={i}")
        edges = edge_stream(spark, src, max_files_per_trigger=1)
        sc.distinct_edges_stream(edges, f"{folder}/pairs", f"{folder}/pairs_progress")
        sc.daily_new_follows_stream(edges, f"{folder}/days", f"{folder}/days_progress")
    assert rows(sc.read_distinct_edges(spark, f"{folder}/pairs")) == [
        (1, 2, 3, day, day), (3, 2, 1, later, day), (3, 4, 1, later, later)]
    assert rows(sc.read_daily_new_follows(spark, f"{folder}/days")) == [
        (day.date(), 3, 2), (later.date(), 2, 2)]
