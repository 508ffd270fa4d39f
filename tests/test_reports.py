"""Approximate reports against exact answers, the masked copy, and the booking model."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from builders import event_row, intake_row, ledger_row, table, vip_row
from reachplan import jobs
from reachplan.plans import propensity, reports, silver

AS_OF = dt.date(2026, 10, 5)
RUN = dt.datetime(2026, 10, 5, 8)


def test_approx_reach_within_five_percent(spark, data_root):
    clean = jobs.clean_events(spark, os.path.join(data_root, "sf0.01"))
    rows = [event_row(f"e{i}", f"P{i % 5000}", "SENT", campaign="BIG") for i in range(20000)]
    clean = clean.unionByName(silver.silver_outcomes(table(spark, "outreach_outcomes_raw", rows)))
    approx = reports.approx_patients_reached(clean)
    exact = (
        clean.filter(F.col("event_type") == "SENT")
        .groupBy("campaign_id", F.to_date("event_ts").alias("event_date"))
        .agg(F.count_distinct("patient_id").alias("exact"))
    )
    joined = approx.join(exact, [approx.campaign_id.eqNullSafe(exact.campaign_id),
                                 approx.event_date == exact.event_date]).collect()
    assert len(joined) == exact.count() == approx.count()
    for r in joined:
        assert abs(r["approx_patients"] - r["exact"]) <= 0.05 * r["exact"]


def test_score_quantiles_rank_error_within_one_percent(spark):
    rnd = random.Random(11)
    rows = [intake_row(f"P{i:05d}", tier=rnd.choice(["VIP", "HIGH"]), risk=rnd.uniform(0, 100)) for i in range(4000)]
    rows.append(dict(intake_row("NAN"), risk_score_raw=float("nan")))
    intake = table(spark, "patient_intake", rows)
    u = silver.patient_universe(intake, table(spark, "vip_arrivals", []),
                                silver.silver_outcomes(table(spark, "outreach_outcomes_raw", [])),
                                AS_OF)
    scored = silver.priority_scored(u, RUN)
    got = {r["risk_tier"]: r for r in reports.score_quantiles(scored).collect()}
    for tier, r in got.items():
        vals = sorted(x["weighted_priority_score"] for x in scored.filter(
            (F.col("risk_tier") == tier) & (F.col("is_eligible")) & ~F.isnan("weighted_priority_score")).collect())
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = vals[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = vals[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= r[col] <= hi


def test_masked_universe_hides_identity_and_masks_phone(spark):
    intake = table(spark, "patient_intake", [
        intake_row("P1", phone="+13105550101"), intake_row("P2", phone="12"),
        dict(intake_row("P3"), phone_e164=None),
    ])
    u = silver.patient_universe(intake, table(spark, "vip_arrivals", []),
                                silver.silver_outcomes(table(spark, "outreach_outcomes_raw", [])),
                                AS_OF)
    masked = reports.mask_phi(u, "salt").collect()
    keys = [r["patient_key"] for r in masked]
    assert len(set(keys)) == 3 and not any(p in k for k in keys for p in ("P1", "P2", "P3"))
    phones = sorted((r["phone_masked"] or "-") for r in masked)
    assert phones == sorted(["-", "********0101", "12"])
    assert "vip_reason" not in masked[0].asDict()
    again = {r["patient_key"] for r in reports.mask_phi(u, "salt").collect()}
    assert again == set(keys)


def test_booking_model_beats_base_rate_on_held_out_patients(spark):
    # Made-up history: patients with many no-shows rarely book after a send.
    rnd = random.Random(5)
    intake_rows, events = [], []
    for i in range(1500):
        pid = f"P{i:05d}"
        no_shows = rnd.randint(0, 8)
        intake_rows.append(intake_row(pid, no_shows=no_shows, risk=rnd.uniform(20, 90), at="2026-08-20 08:00"))
        for k in range(3):
            day = 1 + k * 9
            events.append(event_row(f"s{i}-{k}", pid, "SENT", at=f"2026-09-{day:02d} 10:00"))
            if rnd.random() < (0.8 if no_shows <= 2 else 0.05):
                events.append(event_row(f"b{i}-{k}", pid, "SCHEDULED", at=f"2026-09-{day + 2:02d} 10:00"))
    intake = table(spark, "patient_intake", intake_rows)
    clean = silver.silver_outcomes(table(spark, "outreach_outcomes_raw", events))
    u = silver.patient_universe(intake, table(spark, "vip_arrivals", []), clean,
                                AS_OF)
    scored = silver.priority_scored(u, RUN)
    result = propensity.booking_propensity(clean, scored, intake, table(spark, "vip_arrivals", []))
    assert result.holdout_rows > 0
    assert result.holdout_log_loss < 0.8 * result.baseline_log_loss
    assert result.scores.filter(~F.col("booking_propensity").between(0, 1)).count() == 0


def test_booking_model_learns_from_what_was_known_at_the_send(spark):
    intake = table(spark, "patient_intake", [
        intake_row("A", tier="high", no_shows=1, visit="2026-08-22", at="2026-09-01 10:00"), intake_row("A", tier="LOW", no_shows=7, at="2026-09-05 10:00"),
        intake_row("B", at="2026-09-02 10:00"),
    ])
    sends = [("s1", "A", "2026-09-01 10:00"), ("s2", "A", "2026-09-04 10:00"), ("s3", "A", "2026-09-06 10:00"), ("s4", "B", "2026-09-01 10:00")]
    clean = silver.silver_outcomes(table(spark, "outreach_outcomes_raw", [event_row(e, p, "SENT", at=at) for e, p, at in sends]))
    vip = table(spark, "vip_arrivals", [vip_row("A", at="2026-09-03 10:00")])
    rows = propensity.send_features(propensity.label_sends(clean), intake, vip).collect()
    assert {r.event_id: (r.no_shows, r.is_vip, r.is_high) for r in rows} == {"s1": (1, 0, 1), "s2": (1, 1, 0), "s3": (7, 0, 0)}
    assert {r.event_id: r.recency_days for r in rows}["s2"] == 13


def test_booking_labels_use_the_horizon_exactly(spark):
    events = [
        event_row("s1", "A", "SENT", at="2026-09-01 10:00"),
        event_row("b1", "A", "SCHEDULED", at="2026-09-15 10:00"),
        event_row("s2", "B", "SENT", at="2026-09-01 10:00"),
        event_row("b2", "B", "SCHEDULED", at="2026-09-15 10:01"),
        event_row("s3", "C", "SENT", at="2026-09-01 10:00"),
        event_row("b3", "C", "SCHEDULED", at="2026-09-01 09:59"),
    ]
    clean = silver.silver_outcomes(table(spark, "outreach_outcomes_raw", events))
    got = {r["patient_id"]: r["booked"] for r in propensity.label_sends(clean, 14).collect()}
    assert got == {"A": True, "B": False, "C": False}


def test_contact_history_ends_on_the_given_day(spark):
    events = [event_row("a", "A", "SENT", at="2026-10-10 10:00"), event_row("b", "A", "SENT", at="2026-10-21 10:00")]
    clean = silver.silver_outcomes(table(spark, "outreach_outcomes_raw", events))
    (row,) = reports.patient_contact_history(clean, dt.date(2026, 10, 19)).collect()
    assert (row["sends"], row["days_since_last_send"]) == (1, 9)


def test_only_later_rows_refill_a_suppression(spark):
    rows = [ledger_row(f"P{i}", 1, "SUPPRESSED" if i == 0 else "PLANNED", rank=i + 1) for i in range(5)]
    audit = lambda some: reports.suppression_audit(table(spark, "dispatch_ledger", some)).first()["backfilled_rows"]
    assert audit(rows) == 0
    assert audit([*rows, ledger_row("Q", 1, "PLANNED", rank=6, at="2026-10-05 12:00")]) == 1


def test_pseudonyms_depend_on_the_key(spark):
    u = silver.patient_universe(table(spark, "patient_intake", [intake_row("A")]), table(spark, "vip_arrivals", []),
                                silver.silver_outcomes(table(spark, "outreach_outcomes_raw", [])), AS_OF)
    assert reports.mask_phi(u, "one").first()["patient_key"] != reports.mask_phi(u, "two").first()["patient_key"]
