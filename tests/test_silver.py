"""Clean events, the patient universe and scores on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import event_row, intake_row, sample_feeds, table, vip_row
from reachplan.plans import reports, silver

AS_OF = dt.date(2026, 10, 5)
RUN = dt.datetime(2026, 10, 5, 8, 0)


def _universe(spark, intake, vip, events, as_of=AS_OF):
    return silver.patient_universe(intake, vip, silver.silver_outcomes(events), as_of)


def _by_id(df):
    return {r["patient_id"]: r for r in df.collect()}


def test_sample_funnel_and_scores(spark):
    intake, vip, events = sample_feeds(spark)
    u = _universe(spark, intake, vip, events)
    f = reports.eligibility_funnel(u).collect()[0].asDict()
    assert f == {
        "total_patients": 11, "eligible_patients": 4, "ineligible_no_consent": 1, "ineligible_dnc": 1,
        "ineligible_bad_phone": 2, "ineligible_opted_out": 1, "ineligible_already_scheduled": 1,
    }
    scores = _by_id(silver.priority_scored(u, RUN))
    # 0.45 risk + 0.20 days (up to 365) + 0.20 conditions (up to 10) + 0.15 no-shows (up to 8)
    expected = {"escalated": 29.2, "regular": 32.9, "never-seen": 101.8, "clicked": 26.15, "refused": 23.1, "low-tier": 49.25,
                "bad-phone": 18.0, "no-contact": 34.7, "opted-out": 14.5, "booked": 37.6, "walk-in": 73.0}
    assert {p: r["weighted_priority_score"] for p, r in scores.items()} == pytest.approx(expected, abs=1e-9)
    queue = reports.ranked_queue(silver.priority_scored(u, RUN)).orderBy("selected_rank").collect()
    assert [(r["selected_rank"], r["patient_id"]) for r in queue] == [(1, "escalated"), (2, "never-seen"), (3, "regular"), (4, "clicked")]


def test_patient_known_from_a_vip_arrival_only(spark):
    intake, vip, events = sample_feeds(spark)
    p = _by_id(_universe(spark, intake, vip, events))["walk-in"]
    assert p["risk_tier"] == "VIP" and p["is_vip_arrival"] and p["is_eligible"] is False
    assert p["consent_sms"] is None and p["is_valid_phone"] is False


def test_withdrawn_consent_then_vip_arrival(spark):
    intake = table(spark, "patient_intake", [
        intake_row("A", consent=True, at="2026-10-01 08:00"),
        intake_row("A", consent=False, at="2026-10-02 08:00"),
    ])
    vip = table(spark, "vip_arrivals", [vip_row("A", at="2026-10-03 08:00")])
    events = table(spark, "outreach_outcomes_raw", [])
    a = _by_id(_universe(spark, intake, vip, events))["A"]
    assert a["risk_tier"] == "VIP" and a["consent_sms"] is False and a["is_eligible"] is False


def test_later_intake_overrides_vip_tier_and_ties_go_to_vip(spark):
    intake = table(spark, "patient_intake", [
        intake_row("A", tier="high", at="2026-10-03 08:00"),
        intake_row("B", tier="HIGH", at="2026-10-03 08:00"),
    ])
    vip = table(spark, "vip_arrivals", [vip_row("A", at="2026-10-02 08:00"), vip_row("B", at="2026-10-03 08:00")])
    u = _by_id(_universe(spark, intake, vip, table(spark, "outreach_outcomes_raw", [])))
    assert u["A"]["risk_tier"] == "HIGH" and u["A"]["is_vip_arrival"]
    assert u["B"]["risk_tier"] == "VIP"


def test_null_consent_leaves_eligibility_null(spark):
    intake = table(spark, "patient_intake", [intake_row("A", consent=None)])
    u = _by_id(_universe(spark, intake, table(spark, "vip_arrivals", []), table(spark, "outreach_outcomes_raw", [])))
    assert u["A"]["is_eligible"] is None


def test_outcome_flags_ignore_campaign_and_cancellation(spark):
    intake = table(spark, "patient_intake", [intake_row(p) for p in ("A", "B", "C")])
    events = table(spark, "outreach_outcomes_raw", [
        event_row("e1", "A", "SCHEDULED", at="2026-10-01 08:00"),
        event_row("e2", "A", "CANCELLED", at="2026-10-02 08:00"),
        event_row("e3", "B", "RESCHEDULED"),
        event_row("e4", "C", "OPT_OUT", campaign="OTHER"),
    ])
    u = _by_id(_universe(spark, intake, table(spark, "vip_arrivals", []), events))
    assert u["A"]["already_scheduled"] and not u["A"]["is_eligible"]
    assert not u["B"]["already_scheduled"] and u["B"]["is_eligible"]
    assert u["C"]["has_opted_out"] and not u["C"]["is_eligible"]


def test_score_terms_for_missing_future_and_capped_features(spark):
    intake = table(spark, "patient_intake", [
        intake_row("A", risk=0.0, visit=None, chronic=0, no_shows=0),
        intake_row("B", risk=0.0, visit="2026-10-15", chronic=11, no_shows=9),
    ])
    u = _universe(spark, intake, table(spark, "vip_arrivals", []), table(spark, "outreach_outcomes_raw", []))
    s = _by_id(silver.priority_scored(u, RUN))
    assert s["A"]["weighted_priority_score"] == pytest.approx(73.0)
    assert s["B"]["weighted_priority_score"] == pytest.approx(-2.0 + 2.0 + 1.2)
    assert s["B"]["chronic_condition_count"] == 11


def test_blank_redelivery_does_not_replace_valid_event(spark):
    raw = table(spark, "outreach_outcomes_raw", [
        event_row("e1", "A", " opt_out\t", at="2026-10-01 08:00", ingested="2026-10-01 09:00"),
        event_row("e1", "A", "  ", at="2026-10-01 08:00", ingested="2026-10-05 09:00", subtype="RETRY"),
        event_row("e2", "A", "SENT", at="2026-10-01 08:00", ingested="2026-10-01 09:00", subtype=" x "),
        event_row("e2", "A", "DELIVERED", at="2026-10-01 08:05", ingested="2026-10-02 09:00", subtype="  "),
        event_row("e3", None, "SENT"),
    ])
    rows = {r["event_id"]: r for r in silver.silver_outcomes(raw).collect()}
    assert set(rows) == {"e1", "e2"}
    assert rows["e1"]["event_type"] == "OPT_OUT"
    assert rows["e2"]["event_type"] == "DELIVERED" and rows["e2"]["event_subtype"] is None


@pytest.mark.parametrize(
    "phone,valid",
    [("+1234567", False), ("+12345678", True), ("+123456789012345", True), ("+1234567890123456", False),
     ("+0123456789", False), ("+12345678\n", False), (None, False), ("+1234５678", False)],
)
def test_phone_rule(spark, phone, valid):
    intake = table(spark, "patient_intake", [dict(intake_row("A"), phone_e164=phone)])
    u = _by_id(_universe(spark, intake, table(spark, "vip_arrivals", []), table(spark, "outreach_outcomes_raw", [])))
    assert u["A"]["is_valid_phone"] is valid


def test_reconcile_does_not_depend_on_split(spark):
    raw = table(spark, "outreach_outcomes_raw", [
        event_row("e1", "A", "SENT", at="2026-10-01 08:00", ingested="2026-10-01 09:00"),
        event_row("e1", "A", "OPT_OUT", at="2026-10-01 08:00", ingested="2026-10-08 09:00"),
        event_row("e2", "B", "SENT", at="2026-10-01 08:00", ingested=None),
        event_row("e3", "B", "  ", at="2026-10-01 08:00", ingested="2026-10-09 09:00"),
    ])
    full = silver.reconcile_late_outcomes(silver.silver_outcomes(raw.limit(0)), raw)
    for cut in ("2026-10-02", "2026-10-09", "2026-10-30"):
        before = F.coalesce(F.col("_ingested_at") < F.lit(cut).cast("timestamp"), F.lit(False))
        part = silver.reconcile_late_outcomes(silver.silver_outcomes(raw.filter(before)), raw.filter(~before))
        assert sorted(map(tuple, part.collect())) == sorted(map(tuple, full.collect()))
    late = {r["event_id"]: r["is_late"] for r in full.collect()}
    assert late == {"e1": True, "e2": False}


def test_latest_rows_null_landing_time_is_oldest(spark):
    intake = table(spark, "patient_intake", [
        intake_row("A", risk=1.0, at="2026-10-01 08:00", ingested="2026-10-01 09:00"),
        dict(intake_row("A", risk=2.0, at="2026-10-01 08:00"), _ingested_at=None),
        intake_row("A", risk=3.0, at="2026-09-30 08:00", ingested="2026-10-09 09:00"),
    ])
    got = silver.latest_intake(intake).collect()
    assert len(got) == 1 and got[0]["risk_score_raw"] == 1.0
    vip = table(spark, "vip_arrivals", [vip_row("A", at="2026-10-01 08:00", reason="old"),
                                        vip_row("A", at="2026-10-02 08:00", reason="new")])
    assert [r["vip_reason"] for r in silver.latest_vip(vip).collect()] == ["new"]
