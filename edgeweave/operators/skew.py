"""Salting of hot join keys.

Adaptive execution splits skewed shuffle partitions, but a side that is
stored bucketed is read without a shuffle, so one bucket holding a hot key
(say a third of all rows) would be one task.  Such keys are salted before
the table is stored: the hot key's rows are spread over ``salts`` buckets by
a hash of another column, and the other join side repeats its rows of hot
keys once per salt.  Only keys above ``share`` of all rows are hot, so at
most ``1 / share`` of them exist and the list collected to the driver is
bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "salt"


def hot_keys(df: DataFrame, key: str, share: float,
             rows: int | None = None) -> list:
    """Values of ``key`` carried by more than ``share`` of the rows of ``df``
    (at most ``1 / share`` values, the heaviest first).
    ``rows`` is the row count of ``df`` when already known."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    rows = df.count() if rows is None else rows
    threshold = max(1, int(share * rows))
    top = (counts.where(F.col("n") > threshold).orderBy(F.desc("n"))
           .collect())
    return [r[key] for r in top]


def _is_hot(col: Column, hot: list) -> Column:
    return col.isin(hot) if hot else F.lit(False)


def salt_rows(df: DataFrame, key: str, hot: list, salts: int, spread_by: str) -> DataFrame:
    """Add ``salt``: a hash of ``spread_by`` modulo ``salts`` for hot keys, 0 otherwise."""
    # Never a constant, so that Spark can group rows within the buckets they were dealt into.
    among = F.when(_is_hot(F.col(key), hot), F.lit(salts)).otherwise(F.lit(1))
    return df.withColumn(SALT, F.pmod(F.xxhash64(F.col(spread_by)), among).cast("int"))


def fan_out(df: DataFrame, key: str, hot: list, salts: int) -> DataFrame:
    """Repeat each row of a hot key once per salt (``salt`` 0..salts-1);
    other rows get salt 0."""
    every = F.sequence(F.lit(0), F.lit(salts - 1))
    return df.withColumn(SALT, F.explode(F.when(_is_hot(F.col(key), hot), every)
                                         .otherwise(F.array(F.lit(0)))))
