"""Round trips through the text sinks and readers."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import edge_df
from edgeweave import sinks
from edgeweave.operators import degrees
from edgeweave.sources.counts import read_centroids, read_count_files
from edgeweave.sources.edges import read_edges, read_edges_csv_files


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_edge_text_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="edgeweave-io-")
    lines = ["1,2", "007,5", " 3 ,\t4  ", "7,8,", "9", "", "4,5,6"]
    spark.createDataFrame([(s,) for s in lines], "value string").coalesce(2) \
        .write.mode("overwrite").text(os.path.join(folder, "edges"))
    got = rows(read_edges(spark, os.path.join(folder, "edges"), on_bad_id="drop"))
    assert got == [(1, 2), (3, 4), (7, 5), (7, 8)]
    csv = rows(read_edges_csv_files(spark, os.path.join(folder, "edges")))
    assert sorted(csv, key=str) == sorted([(1, 2), (7, 5), (3, 4), (7, 8), (9, None), (4, 5)], key=str)


def test_counts_written_sorted_and_read_back(spark):
    folder = tempfile.mkdtemp(prefix="edgeweave-io-")
    edges = edge_df(spark, [(1, 5), (2, 5), (3, 4), (5, 1), (6, 12)])
    counts = degrees.follower_counts(edges)
    out = os.path.join(folder, "counts")
    sinks.write_delimited(counts.repartition(2), out, sort_by=["user_id"])
    assert rows(read_count_files(spark, out)) == rows(counts)
    for part in os.listdir(out):
        if part.startswith("part-"):
            ids = [int(line.split(",")[0]) for line in open(os.path.join(out, part)) if line.strip()]
            assert ids == sorted(ids)


def test_tuples_summary_history_and_centroids(spark):
    folder = tempfile.mkdtemp(prefix="edgeweave-io-")
    df = spark.createDataFrame([(1, 2), (3, 4)], "a long, b long")
    sinks.write_tuples(df, os.path.join(folder, "t"))
    assert sorted(r[0] for r in spark.read.text(os.path.join(folder, "t")).collect()) == ["(1,2)", "(3,4)"]
    sinks.write_summary(spark.createDataFrame([(12, 4)], "w long, t long"),
                        os.path.join(folder, "s"), label="closed_walks,triangles")
    assert [r[0] for r in spark.read.text(os.path.join(folder, "s")).collect()] == [
        "closed_walks,triangles 12,4"]
    hist = spark.createDataFrame([(1, 0.5), (2, 1.0)], "iteration int, total double")
    sinks.write_history(hist, os.path.join(folder, "h"))
    folders = sorted(n for n in os.listdir(os.path.join(folder, "h")) if n.startswith("iteration="))
    assert folders == ["iteration=1", "iteration=2"]
    cents = spark.createDataFrame([(5, "c2"), (5, "c1"), (9, "c3")], "v long, n string")
    sinks.write_delimited(cents, os.path.join(folder, "c", "round"))
    got = rows(read_centroids(spark, os.path.join(folder, "c")))
    assert got == [("c1", 5), ("c3", 9)]


def test_single_file_csv(spark):
    folder = tempfile.mkdtemp(prefix="edgeweave-io-")
    df = spark.range(100).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")).repartition(4)
    sinks.write_csv(df, os.path.join(folder, "one"), single_file=True)
    parts = [p for p in os.listdir(os.path.join(folder, "one")) if p.startswith("part-")]
    assert len(parts) == 1
    back = spark.read.schema("src long, dst long").csv(os.path.join(folder, "one"))
    assert rows(back) == rows(df)


def test_jobs_write_the_files_they_promise(spark, tmp_path):
    from edgeweave.plans import jobs
    ring = spark.createDataFrame([(i, (i + 1) % 120) for i in range(120)] + [(2, 0), (5, 0)],
                                 "src long, dst long")

    def text(*parts):
        files = sorted(tmp_path.joinpath(*parts).glob("part-*"))
        return len(files), [line for f in files for line in f.read_text().splitlines()]

    jobs.pagerank_follows_job(ring, str(tmp_path / "ranks"), iterations=2)
    files, top = text("ranks", "top")
    found = [(-float(rank), int(i)) for i, rank in (line.split(",") for line in top)]
    assert files == 1 and len(found) == 100 and found == sorted(found)
    jobs.triangle_count_shuffle_job(ring, str(tmp_path / "walks"))
    assert text("walks", "summary")[1] == ["closed_walks,triangles 3,1"]
    files, walks = text("walks", "walks")
    assert files == 1 and sorted(walks) == ["0,1,2", "1,2,0", "2,0,1"]
    sources = spark.createDataFrame([(4, 0), (9, 7)], "run_id int, id long")
    jobs.bfs_distances_job(ring.where("src < 3"), sources, str(tmp_path / "bfs"))
    assert {p.name for p in (tmp_path / "bfs").glob("run_id=*")} == {"run_id=4", "run_id=9"}
