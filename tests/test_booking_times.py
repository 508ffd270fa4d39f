"""Waiting times until a booking, with patients who haven't booked yet."""

from __future__ import annotations

import datetime as dt

import pytest

from reachplan.plans.booking_times import booking_cases, time_to_booking

START = dt.datetime(2026, 10, 1)


def events(spark, rows):
    rows = [(p, c, kind, START + dt.timedelta(hours=h)) for p, c, kind, h in rows]
    return spark.createDataFrame(rows, "patient_id string, campaign_id string, event_type string, event_ts timestamp")


def test_waiting_patients_leave_the_share_unbiased(spark):
    rows = [("a", "x", "SENT", 0), ("a", "x", "SENT", 20), ("a", "x", "SCHEDULED", 47)]  # booked on day 1, counted from the first text
    rows += [("b", "x", "SCHEDULED", 1), ("b", "x", "SENT", 2), ("b", "y", "SCHEDULED", 3)]  # neither booking follows this campaign's text
    rows += [("c", "x", "SENT", 60), ("d", None, "SENT", 0), ("d", None, "SCHEDULED", 0), ("e", "x", "REPLIED", 72)]
    got = [tuple(r) for r in time_to_booking(events(spark, rows)).orderBy("campaign_id", "day").collect()]
    assert got == [(None, 0, 1, 1, 0, 1.0), ("x", 0, 3, 0, 1, 0.0), ("x", 1, 2, 1, 0, 0.5), ("x", 2, 1, 0, 1, 0.5)]


def test_share_never_falls_and_every_case_ends_once(spark):
    rows = [(f"p{k}", "x", kind, (k * 37) % 500 + extra) for k in range(200) for kind, extra in (("SENT", 0), ("SCHEDULED" if k % 3 else "CLICKED", k % 90))]
    table = events(spark, rows)
    got = time_to_booking(table).orderBy("day").collect()
    shares = [r.share_booked for r in got]
    assert shares == sorted(shares) and 0 <= shares[0] and shares[-1] <= 1
    assert sum(r.booked + r.still_waiting for r in got) == booking_cases(table).count() == got[0].at_risk == 200
    assert [r.day for r in got] == list(range(len(got)))


def test_no_texts(spark):
    assert time_to_booking(events(spark, [("a", "x", "SCHEDULED", 1)])).count() == 0
    assert time_to_booking(events(spark, [("a", "x", "SENT", 1)])).first().share_booked == pytest.approx(0)
