"""Data-quality and activity reports over the typed edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeweave.functions.ids import BAD_ID, OK, WRONG_FIELD_COUNT

_DAY_MICROS = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def edge_quality_report(edges: DataFrame) -> DataFrame:
    """Per landing batch: rows, null ids, self-follows, exact repeats, late,
    future-dated and time-less rows.

    Exact repeats are found by grouping on all five columns (nulls equal);
    the other counts are evaluated on the same groups, so the whole report
    is two aggregations and one wide shuffle.
    """
    cols = ["load_batch", "src", "dst", "followed_at", "loaded_at"]
    grouped = edges.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    late = F.col("followed_at") < F.col("loaded_at") - F.expr("INTERVAL 24 HOURS")
    return grouped.groupBy("load_batch").agg(
        F.sum(n).cast("bigint").alias("rows"),
        rows_where(F.col("src").isNull() | F.col("dst").isNull()).alias("null_ids"),
        rows_where(F.col("src") == F.col("dst")).alias("self_follows"),
        F.sum(n - 1).cast("bigint").alias("exact_repeats"),
        rows_where(late).alias("late"),
        rows_where(F.col("followed_at") > F.col("loaded_at")).alias("future"),
        rows_where(F.col("followed_at").isNull()).alias("no_time"),
    )


def daily_new_follows(edges: DataFrame) -> DataFrame:
    """Per UTC day of ``followed_at``: rows and distinct followed accounts."""
    return (edges.where(F.col("followed_at").isNotNull())
            .groupBy(utc_day(F.col("followed_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("follows"),
                 F.count_distinct("dst").alias("followed_accounts")))


def edge_line_status_summary(validated: DataFrame) -> DataFrame:
    """Per raw file: lines, accepted lines and rejections by reason."""
    def count_status(status: str) -> Column:
        return F.count_if(F.col("status") == status).cast("bigint")

    return validated.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        count_status(OK).alias("ok"),
        count_status(WRONG_FIELD_COUNT).alias("wrong_field_count"),
        count_status(BAD_ID).alias("bad_id"))


def saved_counts_check(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Stored vs recomputed follower counts, account by account.

    ``stored`` comes from ``sources.counts.stored_counts`` and ``current``
    from ``follower_counts``; a full outer join on the account keeps rows of
    either side.
    """
    cur = current.select("user_id", F.col("followers").alias("current"))
    joined = stored.join(cur, "user_id", "full_outer")
    return joined.select(
        "user_id", "stored", "current",
        (F.col("current") - F.col("stored")).alias("diff"),
        F.coalesce(F.col("conflicting"), F.lit(False)).alias("conflicting"))
