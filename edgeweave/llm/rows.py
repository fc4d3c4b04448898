"""Helpers shared by the text operators: reading tables, Arrow batches, row selection."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.sources.tables import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def whole_text(name: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def crc_fold(folds: int, name: str = "doc_id") -> Column:
    """``crc32`` of the id's decimal text modulo ``folds``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(name).cast("string")) % folds, F.lit(-1))


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
                rows: int = 256) -> DataFrame:
    """Apply ``fn`` to Arrow batches of at most ``rows`` rows, so that memory
    stays bounded when texts are very long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield fn(batch.slice(start, rows))

    return df.mapInArrow(run, schema)


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """The UTF-8 bytes of a text column without nulls."""
    return batch.column(name).cast(pa.binary()).to_pylist()


def table(batch: pa.RecordBatch, keep: list[str], **new) -> pa.RecordBatch:
    """The columns ``keep`` of a batch with new columns after them."""
    arrays = [batch.column(c) for c in keep]
    arrays += [v if isinstance(v, pa.Array) else pa.array(v) for v in new.values()]
    return pa.RecordBatch.from_arrays(arrays, names=[*keep, *new])


def row_key() -> Column:
    """Tells rows apart that share an id: a hash of the id and the text."""
    return F.xxhash64("doc_id", "text")


def by_id() -> Column:
    """Orders rows by id with null ids last."""
    return F.coalesce("doc_id", F.lit((1 << 63) - 1))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def named_in(docs: DataFrame, named: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``docs`` with the rows named by ``doc_id`` and ``row_key``."""
    named = named.select("doc_id", "row_key")
    key = free_name(docs, "_row_key")
    named = named.toDF(free_name(docs, "_id"), free_name(docs, "_key"))
    return docs.withColumn(key, row_key()).join(
        named, F.col(key).eqNullSafe(F.col(named.columns[1]))
        & F.col("doc_id").eqNullSafe(F.col(named.columns[0])), how)


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (``doc_id``, ``row_key``), each once.

    Rows repeated with the same id and text count as one.  All columns of
    ``docs`` come back under their names.
    """
    found = named_in(docs, kept, "left_semi")
    return found.dropDuplicates([free_name(docs, "_row_key"), "doc_id"]).select(*docs.columns)
