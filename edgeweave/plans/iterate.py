"""Helpers for driver loops over distributed DataFrames.

Each round of an iterative algorithm builds a plan on top of the previous
round's result.  Without cutting lineage the logical plan doubles every
round, so every round's state is materialized with a reliable
``checkpoint()`` into the session's shared checkpoint folder (never a local
checkpoint, which would not survive the loss of an executor).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.session import checkpoint_dir, scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it reliably and return a DataFrame whose
    plan starts from the stored copy (keeping its partitioning)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the (possibly distributed) file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it is absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path`` (empty if it is absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``: it is either there or not, never half written."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, False).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate results that the calling job made itself."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` ran to its end.

    Spark leaves ``_SUCCESS`` as the last step of a write, so a folder that a
    stopped run has begun does not count.
    """
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def finished_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` whose write has finished."""
    base = path.rstrip("/")
    return [name for name in list_subfolders(spark, base) if finished(spark, f"{base}/{name}")]


# Rows a bucket of a stored loop-invariant table should hold (tens of MB).
ROWS_PER_BUCKET = 1_000_000


def bucket_count(spark: SparkSession, rows: int) -> int:
    """Buckets for a stored table of ``rows`` rows: about ``ROWS_PER_BUCKET``
    rows each, at least the cluster's parallelism and at most the number of
    buckets that Spark allows.  Bucketed sides are never coalesced by adaptive
    execution, so they are sized here instead."""
    wanted = max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_BUCKET))
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return max(1, min(most, wanted))


@dataclass(frozen=True)
class StoredTable:
    """A bucketed table in the shared folder, listed in the catalog only while
    the job that made it needs its bucketing."""

    spark: SparkSession
    name: str
    path: str

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append rows, keeping the bucketing."""
        df.write.mode("append").insertInto(self.name)

    def unlist(self) -> DataFrame:
        """Take the table out of the catalog and return its rows, which stay stored."""
        schema = self.rows().schema
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        return self.spark.read.schema(schema).parquet(self.path)

    def delete(self) -> None:
        """Remove the table and its rows."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        remove_folder(self.spark, self.path)


def bucketed_table(df: DataFrame, by: list, name: str, buckets: int,
                   partition_by: list | None = None, sort_by: list | None = None,
                   count_as: str | None = None) -> StoredTable:
    """Store ``df`` as an external table bucketed by ``by`` in the shared folder.

    Loop-invariant inputs of iterative jobs (edge weights, edges, the visited
    set) are stored this way once: a join on the bucket columns then reads
    the stored side without shuffling it, and only the small per-round side
    moves.  One file per bucket keeps scans simple; with ``sort_by`` its rows
    are sorted, so that a filter on those columns skips most pages.  With
    ``count_as`` equal rows are stored once, with their number in that column.
    """
    spark = df.sparkSession
    table = f"edgeweave_{name}_{uuid.uuid4().hex[:12]}"
    path = scratch_dir(spark, table)
    dealt = df.repartition(buckets, *by)
    if count_as:  # equal rows are in one bucket already
        dealt = dealt.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_as))
    writer = dealt.write.bucketBy(buckets, *by).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(table)
    return StoredTable(spark, table, path)


# Largest row count of a per-round side that is replicated to every task; the
# count is known exactly (vertex count, observed frontier size), so the
# broadcast size is proven, and larger sides are joined after a shuffle.
BROADCAST_ROWS = 2_000_000


def join_side(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``df`` when its known row count is at most ``BROADCAST_ROWS``,
    else leave it to a sort-merge join, which can spill."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df.hint("merge")
