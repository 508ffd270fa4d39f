"""Faults planted in silver and gold: each check that stops a send reports its own."""

from __future__ import annotations

from builders import event_row, table
from reachplan.plans import quality


def test_event_checks_report_planted_faults(spark):
    events = table(spark, "outreach_outcomes_raw", [
        event_row("ok", "A", "SENT"), event_row("twice", "A", "SENT"), event_row("twice", "B", "SENT"), event_row("raw", "A", " sent"),
        event_row("blank", "A", ""),
    ])
    assert {r.event_id for r in quality.dq_outcome_not_normalized(events).collect()} == {"raw", "blank"}
    assert [tuple(r) for r in quality.dq_outcome_duplicates(events).collect()] == [("twice", 2)]


def test_universe_checks_report_planted_faults(spark):
    schema = "patient_id string, risk_tier string, is_eligible boolean, consent_sms boolean, do_not_contact boolean, phone_e164 string, has_opted_out boolean, already_scheduled boolean"
    good = ("HIGH", True, True, False, "+13105550001", False, False)
    rows = [("ok", *good), ("twice", *good), ("twice", *good)]
    rows += [(name, *good[:k], bad, *good[k + 1:]) for name, k, bad in (
        ("consent", 2, None), ("contact", 3, True), ("phone", 4, "310"), ("opted-out", 5, True), ("booked", 6, True))]
    universe = spark.createDataFrame(rows, schema)
    found = lambda check: {r.patient_id for r in check(universe).collect()}
    assert found(quality.dq_universe_duplicates) == {"twice"}
    assert found(quality.dq_eligible_uncontactable) == {"consent", "contact", "phone"}
    assert found(quality.dq_eligible_but_blocked) == {"opted-out", "booked"}
