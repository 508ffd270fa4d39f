"""Audiences from daily summaries, exact for small sets and close for large ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reachplan.plans import audience as op

DAY = dt.date(2026, 10, 5)


def test_large_audiences_stay_within_three_percent(spark):
    """Everyone is texted on one of three days, every third patient books and every fifth opts out on another."""
    people = 120_000
    texts = spark.range(people).selectExpr("id", "'SENT' as event_type", "id % 3 as day")
    books = spark.range(0, 2 * people, 3).selectExpr("id", "'SCHEDULED' as event_type", "id % 2 as day")
    outs = spark.range(0, people, 5).selectExpr("id", "'OPT_OUT' as event_type", "2L as day")
    events = texts.union(books).union(outs).union(texts).select(
        F.lit("C").alias("campaign_id"), F.concat(F.lit("P"), "id").alias("patient_id"), "event_type",
        F.timestamp_seconds(F.lit(int(dt.datetime(2026, 10, 5, tzinfo=dt.timezone.utc).timestamp())) + F.col("day") * 86400).alias("event_ts"),
    )
    ranges = spark.createDataFrame([("C", 1, DAY, DAY + dt.timedelta(2)), ("C", 2, DAY + dt.timedelta(1), DAY + dt.timedelta(1)), ("X", 3, DAY, DAY)],
                                   "campaign_id string, week int, first_day date, last_day date")
    got = {r.week: tuple(r)[1:] for r in op.audience_overlap(op.daily_audience(events), ranges, ["week"]).collect()}
    assert got[1] == pytest.approx((people, people / 3, people * 0.8), abs=0.03 * people)
    assert got[2] == pytest.approx((people / 3, 0, people / 3), abs=0.01 * people)  # whoever is texted on that day never books
    assert got[3] == (0, 0, 0)
