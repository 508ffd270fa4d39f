"""Selection, ledger, capacity and status changes on small hand-built ledgers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import calendar_rows, event_row, intake_row, ledger_row, sample_feeds, table
from reachplan.plans import gold, quality, silver

AS_OF = dt.date(2026, 10, 5)
RUN = dt.datetime(2026, 10, 5, 8, 0)


def _scored(spark, intake, vip=None, events=None):
    vip = vip if vip is not None else table(spark, "vip_arrivals", [])
    events = events if events is not None else table(spark, "outreach_outcomes_raw", [])
    u = silver.patient_universe(intake, vip, silver.silver_outcomes(events), AS_OF)
    return silver.priority_scored(u, RUN)


def _pool(spark, n, prefix="P"):
    return table(spark, "patient_intake", [intake_row(f"{prefix}{i:03d}", risk=float(100 - i)) for i in range(n)])


def test_sample_plans_four_and_rerun_adds_none(spark):
    intake, vip, events = sample_feeds(spark)
    s = _scored(spark, intake, vip, events)
    cal = table(spark, "campaign_weeks", calendar_rows(weekly=200))
    ledger = table(spark, "dispatch_ledger", [])
    cand = gold.dispatch_candidates(s, cal, ledger, "C1", 1, RUN)
    first = gold.append_new_dispatches(ledger, cand)
    assert first.count() == 4 and first.filter(F.col("send_status") != "PLANNED").count() == 0
    again = gold.append_new_dispatches(first, gold.dispatch_candidates(s, cal, first, "C1", 1, RUN))
    assert again.count() == 4
    facts = gold.merge_appointment_outcomes(table(spark, "appointment_facts", []), silver.silver_outcomes(events))
    assert [r["patient_id"] for r in facts.collect()] == ["booked"]


def test_caps_and_missing_calendar_row(spark):
    s = _scored(spark, _pool(spark, 30))
    cal = table(spark, "campaign_weeks", calendar_rows(weekly=10))
    ledger = table(spark, "dispatch_ledger", [ledger_row(f"X{i}", 1, "SENT", rank=i) for i in range(8)])
    assert gold.dispatch_candidates(s, cal, ledger, "C1", 1, RUN).count() == 2
    assert gold.dispatch_candidates(s, cal, ledger, "C1", 2, RUN).count() == 10
    assert gold.dispatch_candidates(s, cal, ledger, "C1", 9, RUN).count() == 0
    over = table(spark, "dispatch_ledger", [ledger_row(f"X{i}", 1, "PLANNED", rank=i) for i in range(12)])
    assert gold.dispatch_candidates(s, cal, over, "C1", 1, RUN).count() == 0


def test_missing_backfill_check(spark):
    cal = table(spark, "campaign_weeks", calendar_rows(weekly=3))
    led = table(spark, "dispatch_ledger", [
        ledger_row("A", 1, "SENT", rank=1), ledger_row("B", 1, "SENT", rank=2),
        ledger_row("C", 1, "SUPPRESSED", rank=3),
    ])
    out = quality.dq_missing_backfill(led, cal).collect()
    assert [(r["patient_id"], r["remaining_capacity"]) for r in out] == [("C", 1)]
    led2 = table(spark, "dispatch_ledger", [
        ledger_row("A", 1, "SUPPRESSED", rank=1), ledger_row("B", 1, "SENT", rank=2),
        ledger_row("C", 1, "SENT", rank=3),
    ])
    assert quality.dq_missing_backfill(led2, cal).count() == 0


def test_cumulative_cap_reports_one_row_per_week(spark):
    cal = table(spark, "campaign_weeks", calendar_rows(weekly=2, weeks=2))
    led = table(spark, "dispatch_ledger", [ledger_row(f"X{i}", 1, "PLANNED", rank=i) for i in range(4)])
    out = quality.dq_cumulative_cap(led, cal).collect()
    assert [(r["week_num"], r["cumulative_reserved_count"]) for r in out] == [(1, 4)]


def test_sent_patient_who_later_booked_is_reported(spark):
    intake = table(spark, "patient_intake", [intake_row("A")])
    events = table(spark, "outreach_outcomes_raw", [event_row("e1", "A", "SCHEDULED")])
    s = _scored(spark, intake, events=events)
    led = table(spark, "dispatch_ledger", [ledger_row("A", 1, "SENT", rank=1), ledger_row("Z", 1, "PLANNED", rank=2)])
    assert [r["patient_id"] for r in quality.dq_sent_not_eligible(led, s).collect()] == ["A"]
