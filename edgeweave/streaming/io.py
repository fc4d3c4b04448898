"""Stream sources and the idempotent keyed sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.plans.iterate import create_marker, list_files, path_exists

EDGE_SCHEMA = ("src bigint, dst bigint, followed_at timestamp, loaded_at timestamp, "
               "load_batch int")
LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def _stream_path(spark: SparkSession, path: str) -> str:
    """A folder streams as is; a single file becomes a glob matching only it
    (the file source needs a folder or a pattern)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def parquet_stream(spark: SparkSession, path: str, schema: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(spark, path))


def edge_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The follow edge table read as a stream."""
    return parquet_stream(spark, path, EDGE_SCHEMA, max_files_per_trigger)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw edge line table read as a stream."""
    return parquet_stream(spark, path, LINE_SCHEMA, max_files_per_trigger)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Store one micro-batch's rows under ``<sink>/batch_id=<n>`` (replaces a
    previous attempt of the same batch)."""
    df.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame | None:
    """All stored batches of a sink (optionally only those before a batch id)."""
    if not path_exists(spark, sink):
        return None
    df = spark.read.parquet(sink)
    return df if before is None else df.where(F.col("batch_id") < before)


# Every so many batches a keyed sink stores the latest row of every key, so that
# readers skip all batches before.
FULL_EVERY = 50


def _latest(rows: DataFrame, keys: list, values: list) -> DataFrame:
    """The values of each key's row with the highest ``batch_id``."""
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


def _full_path(sink: str) -> str:
    return f"{sink.rstrip('/')}/_full"


def write_keyed(df: DataFrame, sink: str, batch_id: int, keys: list) -> None:
    """Store the rows that a micro-batch updated, or the latest rows of all
    keys in every ``FULL_EVERY``-th batch."""
    spark = df.sparkSession
    full = batch_id % FULL_EVERY == FULL_EVERY - 1
    if full:
        values = [c for c in df.columns if c not in keys]
        old = read_keyed(spark, sink, keys, values, before=batch_id)
        if old is not None:
            df = _latest(old.withColumn("batch_id", F.lit(0))
                         .unionByName(df.withColumn("batch_id", F.lit(1))), keys, values)
    write_batch(df, sink, batch_id)
    if full and str(batch_id) not in list_files(spark, _full_path(sink)):
        create_marker(spark, f"{_full_path(sink)}/{batch_id}")


def read_keyed(spark: SparkSession, sink: str, keys: list, values: list,
               before: int | None = None, only: DataFrame | None = None) -> DataFrame | None:
    """Latest row per key of a keyed sink: the values from the highest batch id.
    With ``only``, just the keys present in that DataFrame are read."""
    df = read_batches(spark, sink, before)
    if df is None:
        return None
    full = [int(name) for name in list_files(spark, _full_path(sink)) if name.isdigit()]
    start = max((b for b in full if before is None or b < before), default=0)
    df = df.where(F.col("batch_id") >= start)
    if only is not None:
        df = df.join(only.select(*keys).distinct(), keys, "left_semi")
    return _latest(df, keys, values)


def run_to_end(writer, checkpoint: str):
    """Start ``writer`` with its checkpoint, process every available file and wait."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
