"""Small consecutive numbers in place of 64-bit account ids."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeweave.plans.iterate import materialize

LARGEST = (1 << 31) - 1
"""The most accounts that a signed 32-bit integer can number from 1 on."""


def compact_ids(ids: DataFrame, largest: int = LARGEST) -> DataFrame:
    """``(id, idx)``: the place of every distinct ``id`` in ascending order, from 1 on.

    The ids are dealt into sorted ranges, each task numbers its own range, and the
    sizes of the ranges before it give the offset.  Only those sizes reach the
    driver.  Raises ``ValueError`` if there are more than ``largest`` ids.  Further
    columns are kept, if an id has the same values in all its rows.
    """
    # Stored, because ranges drawn anew after a lost task would have other borders.
    placed = materialize(ids.where("id is not null").distinct().repartitionByRange("id")
                         .sortWithinPartitions("id").withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)  # the upper bits are the range, the lower ones the row in it
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    total = sum(n for _, n in sizes)
    if total > largest:
        raise ValueError(f"{total} accounts are too many for numbers up to {largest}")
    starts = accumulate((n for _, n in sizes), initial=1)
    offsets = ids.sparkSession.createDataFrame(
        [(p, start) for (p, _), start in zip(sizes, starts)], "part bigint, start bigint")
    return placed.join(F.broadcast(offsets), part == F.col("part")).select(
        *ids.columns, (F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)).cast("int").alias("idx"))


def renumber(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """``(src, dst)`` of every edge row with the numbers of both accounts."""
    a, b = (numbers.select(F.col("id").alias(c), F.col("idx").alias(f"_{c}")) for c in ("src", "dst"))
    return edges.join(a, "src").join(b, "dst").select(F.col("_src").alias("src"), F.col("_dst").alias("dst"))
