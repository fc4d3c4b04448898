"""Streaming follower counts, degrees, two-hop count, distinct edges, daily
activity and line validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.functions.ids import OK
from edgeweave.operators.quality import utc_day
from edgeweave.sources.edges import validate_edge_lines
from edgeweave.streaming.io import (
    read_batches,
    read_keyed,
    run_to_end,
    write_batch,
    write_keyed,
)


def _sink_writer(rows: DataFrame, sink: str, keys: list):
    return rows.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_keyed(df, sink, batch_id, keys))


def follower_counts_stream(edges: DataFrame, sink: str, checkpoint: str):
    """Running rows per followed account; updated counts go to ``sink``."""
    counts = (edges.where(F.col("dst").isNotNull())
              .groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers")))
    return run_to_end(_sink_writer(counts, sink, ["user_id"]), checkpoint)


def read_follower_counts(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed(spark, sink, ["user_id"], ["followers"])


def top_followed(spark: SparkSession, sink: str, n: int = 100) -> DataFrame:
    """The ``n`` most-followed accounts of the current counts, ties by id."""
    return (read_follower_counts(spark, sink)
            .orderBy(F.desc("followers"), F.asc("user_id")).limit(n))


def degrees_stream(edges: DataFrame, sink: str, checkpoint: str, paths_sink: str | None = None):
    """Running in/out degrees; with ``paths_sink`` also the running exact
    two-hop path count.

    Each batch's updated degrees are compared with the stored degrees of the
    same accounts from earlier batches; the path count grows by
    Σ (in_new × out_new − in_old × out_old) over the changed accounts.
    """
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    ends = e.select(F.explode(F.array(
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")))).alias("x"))
    deg = (ends.groupBy(F.col("x.id").alias("id"))
           .agg(F.sum("x.i").cast("bigint").alias("in_degree"),
                F.sum("x.o").cast("bigint").alias("out_degree")))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        df = df.persist()   # read up to three times, computed (and its state saved) once
        if paths_sink is not None:
            old = read_keyed(spark, sink, ["id"], ["in_degree", "out_degree"], before=batch_id,
                             only=df)
            new = df.select("id", (F.col("in_degree") * F.col("out_degree")).alias("p_new"))
            if old is not None:
                old = old.select("id", (F.col("in_degree") * F.col("out_degree")).alias("p_old"))
                new = new.join(old, "id", "left")
            else:
                new = new.withColumn("p_old", F.lit(0).cast("bigint"))
            added = new.agg(F.coalesce(F.sum(F.col("p_new") - F.coalesce(F.col("p_old"), F.lit(0))),
                                       F.lit(0)).alias("added")).first()["added"]
            prior = read_batches(spark, paths_sink, before=batch_id)
            total = 0
            if prior is not None:
                last = prior.orderBy(F.desc("batch_id")).limit(1).collect()
                total = int(last[0]["paths"]) if last else 0
            write_batch(spark.createDataFrame([(total + int(added),)], "paths bigint"),
                        paths_sink, batch_id)
        write_keyed(df, sink, batch_id, ["id"])
        df.unpersist()

    writer = deg.writeStream.outputMode("update").foreachBatch(on_batch)
    return run_to_end(writer, checkpoint)


def read_degrees(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed(spark, sink, ["id"], ["in_degree", "out_degree"])


def read_two_hop_count(spark: SparkSession, paths_sink: str) -> DataFrame:
    """The running path count after the last stored batch (0 before any)."""
    stored = read_batches(spark, paths_sink)
    if stored is None:
        return spark.createDataFrame([(0,)], "paths bigint")
    return stored.orderBy(F.desc("batch_id")).limit(1).select("paths")


def distinct_edges_stream(edges: DataFrame, sink: str, checkpoint: str):
    """One running row per distinct pair with its row count and first times.
    No watermark: a late row is never dropped."""
    agg = (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
           .groupBy("src", "dst")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.min("loaded_at").alias("first_loaded_at"),
                F.min("followed_at").alias("first_followed_at")))
    return run_to_end(_sink_writer(agg, sink, ["src", "dst"]), checkpoint)


def read_distinct_edges(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed(spark, sink, ["src", "dst"], ["rows", "first_loaded_at", "first_followed_at"])


def daily_new_follows_stream(edges: DataFrame, sink: str, checkpoint: str):
    """Running rows per (UTC day of follow time, followed account).

    Windows are calendar days of ``followed_at``, kept without a watermark
    so that rows arriving weeks late still update their own day.  Keeping
    the followed account in the key makes the distinct count exact.
    """
    per_pair = (edges.where(F.col("followed_at").isNotNull())
                .groupBy(utc_day(F.col("followed_at")).alias("day"), F.col("dst"))
                .agg(F.count(F.lit(1)).alias("follows")))
    return run_to_end(_sink_writer(per_pair, sink, ["day", "dst"]), checkpoint)


def read_daily_new_follows(spark: SparkSession, sink: str) -> DataFrame:
    pairs = read_keyed(spark, sink, ["day", "dst"], ["follows"])
    return pairs.groupBy("day").agg(F.sum("follows").cast("bigint").alias("follows"),
                                    F.count("dst").alias("followed_accounts"))


def edge_line_validation_stream(lines: DataFrame, edges_sink: str, quarantine_sink: str,
                                checkpoint: str):
    """Validate lines as they arrive: accepted lines to the edge table,
    rejected lines with their reason to the quarantine, each exactly once."""
    checked = validate_edge_lines(lines)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        write_batch(df.where(F.col("status") == OK)
                    .select("line_id", "file_name", "src", "dst"), edges_sink, batch_id)
        write_batch(df.where(F.col("status") != OK)
                    .select("line_id", "file_name", "line_no", "line",
                            F.col("status").alias("reason")), quarantine_sink, batch_id)
        df.unpersist()

    writer = checked.writeStream.outputMode("append").foreachBatch(on_batch)
    return run_to_end(writer, checkpoint)


def read_validation(spark: SparkSession, edges_sink: str, quarantine_sink: str) -> DataFrame:
    ok = read_batches(spark, edges_sink).select(
        "line_id", F.lit(OK).alias("status"), "src", "dst")
    bad = read_batches(spark, quarantine_sink).select(
        "line_id", F.col("reason").alias("status"),
        F.lit(None).cast("bigint").alias("src"), F.lit(None).cast("bigint").alias("dst"))
    return ok.unionByName(bad)
