"""Quality reports on small hand-built tables with odd rows."""

import datetime as dt

from edgeweave.operators import quality as qa
from edgeweave.sources.counts import read_counts, stored_counts

SCHEMA = "src long, dst long, followed_at timestamp, loaded_at timestamp, load_batch int"


def ts(day, hour=0, minute=0):
    return dt.datetime(2026, 10, day, hour, minute)


def test_edge_quality_report_counts_each_problem(spark):
    rows = [
        (1, 2, ts(3, 1), ts(3, 2), 0),      # fine
        (1, 2, ts(3, 1), ts(3, 2), 0),      # exact repeat of the row above
        (3, 3, ts(3, 1), ts(3, 2), 0),      # self-follow
        (None, 4, None, ts(3, 2), 0),       # null id and no time
        (5, 6, ts(1, 0), ts(3, 2), 0),      # more than a day late
        (7, 8, ts(3, 3), ts(3, 2), 1),      # follow time after landing
        (None, None, None, ts(3, 2), 1),    # two null-id rows that repeat
        (None, None, None, ts(3, 2), 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["load_batch"]: tuple(r)[1:] for r in qa.edge_quality_report(df).collect()}
    # rows, null_ids, self_follows, exact_repeats, late, future, no_time
    assert got[0] == (5, 1, 1, 1, 1, 0, 1)
    assert got[1] == (3, 2, 0, 1, 0, 1, 2)


def test_daily_follows_use_utc_days(spark):
    rows = [(1, 2, dt.datetime(2026, 10, 3, 23, 59), ts(4), 0),
            (1, 2, dt.datetime(2026, 10, 4, 0, 0), ts(4), 0),
            (3, 2, dt.datetime(2026, 10, 4, 12, 0), ts(4), 0),
            (4, None, dt.datetime(2026, 10, 4, 13, 0), ts(4), 0),
            (5, 6, None, ts(4), 0)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        df = spark.createDataFrame(rows, SCHEMA)
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = {r["day"]: (r["follows"], r["followed_accounts"])
               for r in qa.daily_new_follows(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {dt.date(2026, 10, 3): (1, 1), dt.date(2026, 10, 4): (3, 1)}


def test_saved_counts_check_flags_conflicts_and_nulls(spark):
    saved = spark.createDataFrame(
        [(1, 5, "a"), (1, 5, "a"), (2, 3, "a"), (2, 4, "b"), (3, None, "a"), (9, 1, "b")],
        "user_id long, followers long, file_name string")
    current = spark.createDataFrame([(1, 6), (2, 4), (7, 2)], "user_id long, followers long")
    got = {r["user_id"]: tuple(r)[1:] for r in qa.saved_counts_check(stored_counts(saved), current).collect()}
    assert got == {1: (5, 6, 1, False), 2: (4, 4, 0, True), 3: (None, None, None, False),
                   7: (None, 2, None, False), 9: (1, None, None, False)}
    assert sorted(tuple(r) for r in read_counts(saved).collect()) == [
        (1, 5), (1, 5), (2, 3), (2, 4), (9, 1)]
