"""Queries without reference SQL, run on the odd-rows folder and checked against their laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from reachplan import jobs
from reachplan.plans import silver
from reachplan.sources.tables import read_table
from reachplan.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.001")
    return folder


@pytest.mark.parametrize("job,table", [
    (jobs.land_intake_feed, "patient_intake"),
    (jobs.land_vip_feed, "vip_arrivals"),
    (jobs.land_outcome_feed, "outreach_outcomes_raw"),
    (stream_jobs.land_outcomes_incremental, "outreach_outcomes_raw"),
])
def test_landing_keeps_every_row(spark, odd, job, table):
    raw = read_table(spark, odd, table)
    landed = job(spark, odd)
    assert landed.columns == raw.columns
    assert landed.count() == raw.count()
    assert landed.filter(F.col("_ingested_at").isNull()).count() == 0
    kept = landed.drop("_ingested_at").exceptAll(raw.drop("_ingested_at"))
    assert kept.count() == 0


def test_intake_snapshot_stream_matches_latest_rows(spark, odd):
    snap = stream_jobs.stream_intake_current_snapshot(spark, odd)
    raw = read_table(spark, odd, "patient_intake")
    latest = raw.groupBy("patient_id").agg(F.max("intake_ts").alias("t"))
    got = {r["patient_id"]: r["intake_ts"] for r in snap.collect()}
    want = {r["patient_id"]: r["t"] for r in latest.collect()}
    assert got == want
    assert snap.filter(F.col("risk_tier") != F.upper("risk_tier")).count() == 0


def test_masked_universe_is_one_row_per_patient(spark, odd):
    masked = jobs.mask_phi_universe(spark, odd)
    universe = jobs.universe(spark, odd)
    assert masked.count() == universe.count() == masked.select("patient_key").distinct().count()
    ids = [r["patient_id"] for r in universe.select("patient_id").collect()]
    keys = [r["patient_key"] for r in masked.select("patient_key").collect()]
    assert not any(i in k for k in keys for i in ids[:50])


def test_approximate_reach_and_quantiles(spark, odd):
    approx = jobs.approx_patients_reached(spark, odd)
    clean = jobs.clean_events(spark, odd).filter(F.col("event_type") == "SENT")
    exact = clean.groupBy("campaign_id", F.to_date("event_ts").alias("event_date")).agg(
        F.count_distinct("patient_id").alias("exact"))
    rows = approx.join(exact, [approx.campaign_id.eqNullSafe(exact.campaign_id),
                               approx.event_date == exact.event_date]).collect()
    assert len(rows) == exact.count()
    assert all(abs(r["approx_patients"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)

    q = {r["risk_tier"]: r for r in jobs.score_quantiles(spark, odd).collect()}
    scored = jobs.scored(spark, odd)
    for tier, r in q.items():
        s = F.col("weighted_priority_score")
        vals = sorted(x[0] for x in scored.filter(
            (F.col("risk_tier") == tier) & (F.col("is_eligible") == F.lit(True)) & ~F.isnan(s)
        ).select(s).collect())
        n = len(vals)
        assert r["n"] == n
        for qq, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert vals[max(1, math.floor((qq - 0.01) * n)) - 1] <= r[col] <= vals[min(n, math.ceil((qq + 0.01) * n)) - 1]


def test_five_week_replay_keeps_caps(spark, odd):
    ledger = jobs.five_week_campaign(spark, odd)
    cal = {(r["week_num"]): r for r in read_table(spark, odd, "campaign_weeks")
           .filter(F.col("campaign_id") == "FALL26_SMS_REMIND").collect()}
    new = ledger.filter(F.col("dispatch_id").startswith("dsp-"))
    rows = new.collect()
    assert len({r["patient_id"] for r in rows}) == len(rows)
    reserved = ledger.filter((F.col("campaign_id") == "FALL26_SMS_REMIND")
                             & F.col("send_status").isin("PLANNED", "SENT"))
    per_week = {r["week_num"]: r["count"] for r in reserved.groupBy("week_num").count().collect()}
    new_per_week = {r["week_num"]: r["count"] for r in new.groupBy("week_num").count().collect()}
    running = 0
    for w in sorted(cal):
        running += per_week.get(w, 0)
        if new_per_week.get(w):
            assert per_week.get(w, 0) <= cal[w]["weekly_target_count"]
            assert running <= cal[w]["cumulative_target_count"] + sum(
                per_week.get(x, 0) for x in per_week if x not in cal)


def test_vip_displacement_laws(spark, odd):
    before = read_table(spark, odd, "dispatch_ledger")
    after = jobs.displace_for_vips(spark, odd)
    sent_before = before.filter(F.col("send_status") == "SENT")
    assert sent_before.exceptAll(after.filter(F.col("send_status") == "SENT")).count() == 0
    week = after.filter((F.col("campaign_id") == "FALL26_SMS_REMIND") & (F.col("week_num") == 3))
    added = week.filter(F.col("dispatch_id").startswith("dsp-"))
    assert added.filter(F.col("risk_tier") != "VIP").count() == 0
    displaced = after.filter(F.col("send_status") == "DISPLACED").count() - before.filter(
        F.col("send_status") == "DISPLACED").count()
    assert displaced <= added.count()
    assert after.count() == before.count() + added.count()


def test_booking_propensity_scores_every_eligible_patient(spark, odd):
    out = jobs.booking_propensity(spark, odd)
    eligible = jobs.scored(spark, odd).filter(F.col("is_eligible") == F.lit(True))
    assert out.count() == eligible.count()
    assert out.filter(~F.col("booking_propensity").between(0, 1)).count() == 0


def test_clean_events_filter_matches_quarantine(spark, odd):
    tagged = jobs.quarantine_outcome_rows(spark, odd)
    valid = tagged.filter("is_valid").drop("violations", "is_valid")
    normalized = silver.normalize_outcomes(valid)
    assert normalized.count() == valid.count()
    assert silver.normalize_outcomes(read_table(spark, odd, "outreach_outcomes_raw")).count() == valid.count()
