"""How the number of followers changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeweave.operators.affinity import best_ranked
from edgeweave.operators.quality import utc_day


def first_follows(edges: DataFrame) -> DataFrame:
    """Distinct pairs of different accounts with their earliest ``followed_at`` and
    ``loaded_at``: repeated rows and re-follows are one follow."""
    return (edges.where("src != dst").groupBy("src", "dst")
            .agg(F.min("followed_at").alias("followed_at"), F.min("loaded_at").alias("loaded_at")))


def trending_accounts(edges: DataFrame, n: int = 100) -> DataFrame:
    """``(week, rank, user_id, new_followers, increase)``: for each week the ``n``
    accounts whose new followers rose most against the calendar week before.

    Weeks start on Monday, 00:00 UTC.  A follow belongs to the week of its earliest
    ``followed_at``; follows without one are left out.  Accounts that did not rise
    are not ranked, and ties go to the smaller id.
    """
    day = utc_day(F.col("followed_at"))
    weekly = (first_follows(edges).where("followed_at is not null")
              .groupBy("dst", F.date_sub(day, F.weekday(day)).alias("week"))
              .agg(F.count(F.lit(1)).alias("n")))
    # Each week also counts, as the week before, in the next one.
    both = weekly.select("dst", F.explode(F.array(
        F.struct("week", F.col("n").alias("new"), F.lit(0).cast("bigint").alias("before")),
        F.struct(F.date_add("week", 7).alias("week"), F.lit(0).cast("bigint").alias("new"),
                 F.col("n").alias("before")))).alias("w")).select("dst", "w.*")
    changes = (both.groupBy(F.col("dst").alias("user_id"), "week")
               .agg(F.sum("new").alias("new_followers"), F.sum(F.col("new") - F.col("before")).alias("increase"))
               .where("increase > 0"))
    return best_ranked(changes, "week", [F.desc("increase"), F.col("user_id")], n).select(
        "week", "rank", "user_id", "new_followers", "increase")


def follower_history(edges: DataFrame) -> DataFrame:
    """``(user_id, day, new_followers, followers)``: the followers of every account at
    the end of each UTC day on which it gained some.

    A follow counts from the day of its earliest ``followed_at``, or of its earliest
    ``loaded_at`` if it has none.  An account has at most one row a day to add up.
    """
    day = utc_day(F.coalesce("followed_at", "loaded_at"))
    daily = first_follows(edges).groupBy(F.col("dst").alias("user_id"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("new_followers"))
    return daily.selectExpr("user_id", "day", "new_followers",
                            "sum(new_followers) over (partition by user_id order by day) as followers")
