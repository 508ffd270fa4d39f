"""Streaming jobs end equal to the batch rules, across restarts and a replayed micro-batch.

Source rows are made up for the test and written as several Parquet files; the
stream reads one file per micro-batch.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from builders import event_row, intake_row, table
from reachplan.plans import reports, silver
from reachplan.sources import schemas
from reachplan.streaming import outcomes


def _events(spark):
    batches = [
        [event_row("e1", "A", "SENT", at="2026-10-01 08:00", ingested="2026-10-01 08:05"),
         event_row("e2", "B", "OPT_OUT", at="2026-10-01 09:00", ingested="2026-10-01 09:01"),
         event_row("e3", "C", " sent ", at="2026-10-02 09:00", ingested="2026-10-02 09:01", campaign=None)],
        [event_row("e4", "A", "SCHEDULED", at="2026-10-03 08:00", ingested="2026-10-20 08:00"),
         event_row("e1", "A", "  ", at="2026-10-01 08:00", ingested="2026-10-21 08:00", subtype="RETRY")],
        [event_row("e5", "B", "SENT", at="2026-09-20 08:00", ingested="2026-10-19 08:00"),
         event_row("e3", "C", "SENT", at="2026-10-03 23:59", ingested="2026-10-22 09:01", campaign=None),
         event_row("e6", None, "SENT")],
        [event_row("e7", "D", "CANCELLED", at="2026-10-05 08:00", ingested=None),
         event_row("e2", "B", "OPT_OUT", at="2026-10-01 09:00", ingested="2026-10-23 09:01"),
         event_row("e8", "D", "SENT", at="2026-10-10 08:00", ingested="2026-10-10 08:01"),
         event_row("e9", "E", "OPT_OUT", at="2026-10-11 08:00", ingested="2026-10-11 08:01")],
        # Redeliveries that move an event earlier (taking away its patient's newest
        # time) and to another patient id spelling.
        [event_row("e8", "D", "SENT", at="2026-10-04 08:00", ingested="2026-10-12 08:01"),
         event_row("e9", " e", "OPT_OUT", at="2026-10-11 08:00", ingested="2026-10-12 08:01")],
    ]
    return [table(spark, "outreach_outcomes_raw", b) for b in batches]


def _write_files(frames, folder, start=0):
    for i, df in enumerate(frames):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{start + i:03d}")
        for f in glob.glob(f"{folder}/part{start + i:03d}/*.parquet"):
            os.replace(f, f"{folder}/file{start + i:03d}.parquet")


def _replay_last_batch(checkpoint):
    """Forget the last commit, as if the stream stopped after writing but before committing."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_flags_and_daily_counts_survive_restart_and_replay(spark, scratch):
    frames = _events(spark)
    src = f"{scratch}/src"
    os.makedirs(src)
    _write_files(frames[:2], src)
    ck_f, ck_d = f"{scratch}/ck_flags", f"{scratch}/ck_daily"
    outcomes.stream_outcome_flags(spark, src + "/", f"{scratch}/flags", ck_f, max_files=1)
    outcomes.stream_daily_outreach_counts(spark, src + "/", f"{scratch}/daily", ck_d, max_files=1)
    _write_files(frames[2:], src, start=2)
    outcomes.stream_outcome_flags(spark, src + "/", f"{scratch}/flags", ck_f, max_files=1)
    outcomes.stream_daily_outreach_counts(spark, src + "/", f"{scratch}/daily", ck_d, max_files=1)
    _replay_last_batch(ck_f)
    _replay_last_batch(ck_d)
    flags = outcomes.stream_outcome_flags(spark, src + "/", f"{scratch}/flags", ck_f, max_files=1)
    daily = outcomes.stream_daily_outreach_counts(spark, src + "/", f"{scratch}/daily", ck_d, max_files=1)

    raw = frames[0]
    for f in frames[1:]:
        raw = raw.unionByName(f)
    clean = silver.silver_outcomes(raw)
    want_flags = clean.groupBy("patient_id").agg(
        F.bool_or(F.col("event_type") == "OPT_OUT").alias("has_opted_out"),
        F.bool_or(F.col("event_type") == "SCHEDULED").alias("already_scheduled"),
        F.count_distinct("event_id").cast("bigint").alias("event_count"),
        F.max("event_ts").alias("last_event_ts"),
    )
    assert _rows(flags) == _rows(want_flags)
    want_daily = reports.outreach_report_daily(clean).select("campaign_id", "event_date", "sends", "opt_outs", "scheduled")
    assert _rows(daily) == _rows(want_daily)


def test_incremental_landing_lands_each_row_once(spark, scratch):
    frames = _events(spark)
    src = f"{scratch}/src"
    os.makedirs(src)
    _write_files(frames[:3], src)
    bronze, ck = f"{scratch}/bronze", f"{scratch}/ck"
    outcomes.land_outcomes_incremental(spark, src + "/", bronze, ck, max_files=1)
    _write_files(frames[3:], src, start=3)
    landed = outcomes.land_outcomes_incremental(spark, src + "/", bronze, ck, max_files=1)
    assert landed.count() == sum(f.count() for f in frames)
    assert landed.filter(F.col("_ingested_at").isNull()).count() == 0
    assert landed.columns == schemas.names(schemas.OUTREACH_OUTCOMES_RAW)


def test_intake_snapshot_keeps_newest_row(spark, scratch):
    batches = [
        [intake_row("A", risk=1.0, at="2026-10-05 08:00"), intake_row("B", tier="vip", at="2026-10-01 08:00")],
        [intake_row("A", risk=2.0, at="2026-10-01 08:00"), intake_row("B", tier="high", at="2026-10-01 08:00",
                                                                       ingested="2026-10-03 08:00")],
        [intake_row("C", at="2026-10-01 08:00", ingested=None)],
    ]
    frames = [table(spark, "patient_intake", b) for b in batches]
    frames[2] = frames[2].withColumn("_ingested_at", F.lit(None).cast("timestamp"))
    src = f"{scratch}/src"
    os.makedirs(src)
    _write_files(frames[:2], src)
    outcomes.stream_intake_current_snapshot(spark, src + "/", f"{scratch}/state", f"{scratch}/ck", max_files=1)
    _write_files(frames[2:], src, start=2)
    outcomes.stream_intake_current_snapshot(spark, src + "/", f"{scratch}/state", f"{scratch}/ck", max_files=1)
    _replay_last_batch(f"{scratch}/ck")
    snap = outcomes.stream_intake_current_snapshot(spark, src + "/", f"{scratch}/state", f"{scratch}/ck", max_files=1)
    got = {r["patient_id"]: r for r in snap.collect()}
    assert got["A"]["risk_score_raw"] == 1.0
    assert got["B"]["risk_tier"] == "HIGH"
    assert set(got) == {"A", "B", "C"}
