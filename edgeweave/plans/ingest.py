"""Incremental jobs that can be rerun or resumed without double counting.

A run that stops early leaves nothing that readers count, and the next run does
its work again.  Plain Parquet folders are enough; no table format is needed.

``ingest_edge_files``  loads raw edge text files into a typed edge table,
                       taking only files not loaded before.
``upsert_follower_counts`` merges landing batches of edges into a stored
                       follower-count table keyed by account.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.functions.ids import OK
from edgeweave.plans.iterate import finished_subfolders, list_subfolders
from edgeweave.sources.edges import validate_edge_lines


def _p(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


# ---------------------------------------------------------------------------
# Edge file ingest
# ---------------------------------------------------------------------------

def loaded_files(spark: SparkSession, table: str) -> DataFrame | None:
    """``(file_name, run)`` of every committed run of an edge table."""
    base = _p(table, "loaded")
    runs = finished_subfolders(spark, base)
    if not runs:
        return None
    return spark.read.option("basePath", base).parquet(*[_p(base, run) for run in runs])


def ingest_edge_files(lines: DataFrame, table: str, files: list | None = None) -> str:
    """Load the lines of files not loaded before into the edge table.

    ``lines`` has ``line_id, file_name, line_no, line``; ``files`` optionally
    restricts this run to some file names.  Accepted lines go to
    ``<table>/edges/run=<id>``, rejected ones with their reason to
    ``<table>/quarantine/run=<id>``, and the run's file list to
    ``<table>/loaded/run=<id>`` last.  Returns the run id.
    """
    spark = lines.sparkSession
    run = f"r{uuid.uuid4().hex[:16]}"
    todo = lines.select("file_name").distinct()
    if files is not None:
        todo = todo.where(F.col("file_name").isin(list(files)))
    done = loaded_files(spark, table)
    if done is not None:
        todo = todo.join(done.select("file_name"), "file_name", "left_anti")
    todo = todo.persist()
    checked = validate_edge_lines(lines.join(todo, "file_name", "left_semi")).persist()
    (checked.where(F.col("status") == OK).select("line_id", "file_name", "src", "dst")
     .write.mode("overwrite").parquet(_p(table, "edges", f"run={run}")))
    (checked.where(F.col("status") != OK)
     .select("line_id", "file_name", "line_no", "line", F.col("status").alias("reason"))
     .write.mode("overwrite").parquet(_p(table, "quarantine", f"run={run}")))
    todo.write.mode("overwrite").parquet(_p(table, "loaded", f"run={run}"))
    checked.unpersist()
    todo.unpersist()
    return run


def write_validated(lines: DataFrame, out: str) -> DataFrame:
    """Validate raw lines and store them once, partitioned by ``status``.

    Accepted edges are in ``<out>/status=ok``; the other partitions are the
    quarantine, with file, line number and text of each rejected line.  Returns
    the stored ``line_id, status, src, dst`` of every line."""
    spark = lines.sparkSession
    rejected = F.col("status") != OK
    checked = validate_edge_lines(lines).select(
        "line_id", "src", "dst", "status",
        *[F.when(rejected, F.col(c)).alias(c) for c in ("file_name", "line_no", "line")])
    checked.write.partitionBy("status").parquet(out)
    stored = spark.read.schema(checked.schema).parquet(out)
    return stored.select("line_id", "status", "src", "dst")


def _committed(spark: SparkSession, table: str, part: str) -> DataFrame:
    done = loaded_files(spark, table)
    data = spark.read.parquet(_p(table, part))
    if done is None:
        return data.limit(0).drop("run")
    runs = done.select("run").distinct()
    return data.join(runs, "run", "left_semi").drop("run")


def read_edge_table(spark: SparkSession, table: str) -> DataFrame:
    """The loaded edges: ``(line_id, file_name, src, dst)`` of committed runs."""
    return _committed(spark, table, "edges").select("line_id", "file_name", "src", "dst")


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rejected lines of committed runs with their reason."""
    return _committed(spark, table, "quarantine")


# ---------------------------------------------------------------------------
# Follower-count upsert
# ---------------------------------------------------------------------------

STORED_COUNTS = "user_id bigint, followers bigint, load_batch int"


def merged_batches(spark: SparkSession, store: str) -> list:
    """Landing batches merged so far, in ascending order."""
    return sorted(int(name.split("=", 1)[1]) for name in list_subfolders(spark, store)
                  if name.startswith("load_batch="))


def current_counts(spark: SparkSession, store: str) -> DataFrame:
    """The stored table: ``(user_id, followers, last_batch)``."""
    return (spark.read.schema(STORED_COUNTS).parquet(store).groupBy("user_id")
            .agg(F.sum("followers").alias("followers"), F.max("load_batch").alias("last_batch")))


def upsert_follower_counts(edges: DataFrame, store: str,
                           max_merges: int | None = None) -> DataFrame:
    """Merge every landing batch not merged before, in ascending order.

    What a batch adds to each account is one partition of the store, so merging
    a batch costs what it changes.  A partition appears once it is complete; a
    batch without one is counted again by the next run, and none counts twice.
    ``max_merges`` leaves later batches to the next run.  One run at a time may
    write to a store.  Returns the stored table.
    """
    spark = edges.sparkSession
    new = edges.where("dst is not null and load_batch is not null")
    if done := merged_batches(spark, store):
        new = new.where(~F.col("load_batch").isin(done))
    if max_merges is not None:
        first = new.select("load_batch").distinct().orderBy("load_batch").limit(max_merges)
        new = new.join(first, "load_batch", "left_semi")
    # Rebalancing gives each batch few files and splits large batches.
    (new.groupBy("load_batch", F.col("dst").alias("user_id"))
     .agg(F.count("*").alias("followers")).hint("rebalance", "load_batch")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_batch").parquet(store))
    return current_counts(spark, store)
