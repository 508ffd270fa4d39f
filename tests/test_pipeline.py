"""The weekly run end to end: restart safety, reruns and the blocking gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import calendar_rows, event_row, intake_row, ledger_row, sample_feeds, table, vip_row
from reachplan.config import RunParams
from reachplan.plans import pipeline, quality

PARAMS = RunParams(campaign_id="C1", week_num=1, as_of=dt.date(2026, 10, 5), run_ts=dt.datetime(2026, 10, 5, 8))


def _state(spark, ledger=None):
    return pipeline.State(
        table(spark, "campaign_weeks", calendar_rows(weekly=200)),
        ledger if ledger is not None else table(spark, "dispatch_ledger", []),
        table(spark, "appointment_facts", []),
        table(spark, "suppression_list", []),
    )


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_run_is_restart_safe_and_rerun_adds_nothing(spark, scratch):
    intake, vip, events = sample_feeds(spark)
    feeds = pipeline.Feeds(intake, vip, events)
    first = pipeline.run_week(spark, feeds, _state(spark), PARAMS, scratch)
    ledger = first.tables["fact_campaign_dispatch"]
    assert ledger.filter(F.col("send_status") == "PLANNED").count() == 4
    assert first.tables["outbox"].count() == 4 and not first.blocked_by
    restarted = pipeline.run_week(spark, feeds, _state(spark), PARAMS, scratch)
    assert _rows(restarted.tables["fact_campaign_dispatch"]) == _rows(ledger)
    assert _rows(restarted.tables["outbox"]) == _rows(first.tables["outbox"])
    next_run = pipeline.run_week(spark, feeds, _state(spark, ledger), PARAMS, f"{scratch}/again")
    assert _rows(next_run.tables["fact_campaign_dispatch"]) == _rows(ledger)
    summary = {r["check_name"]: r["violations"] for r in next_run.tables["dq_summary"].collect()}
    assert len(summary) == 19 and summary["dq_universe_missing_fields"] == 1


def test_blocking_check_failure_leaves_no_outbox(spark, scratch, monkeypatch):
    intake, vip, events = sample_feeds(spark)
    intake = intake.unionByName(table(spark, "patient_intake", [dict(intake_row("P099"), intake_batch_id=None)]))
    monkeypatch.setattr(quality, "BLOCKING", quality.BLOCKING | {"dq_intake_missing_keys"})
    result = pipeline.run_week(spark, pipeline.Feeds(intake, vip, events), _state(spark), PARAMS, scratch)
    assert result.blocked_by == ["dq_intake_missing_keys"]
    assert "outbox" not in result.tables
    assert result.tables["fact_campaign_dispatch"].count() == 5


def test_an_opt_out_from_an_earlier_delivery_counts(spark, scratch):
    first = pipeline.Feeds(
        table(spark, "patient_intake", [intake_row("A"), intake_row("B")]), table(spark, "vip_arrivals", []),
        table(spark, "outreach_outcomes_raw", [event_row("e", "A", "OPT_OUT", at="2026-10-04 10:00")]),
    )
    week1 = pipeline.run_week(spark, first, _state(spark), PARAMS, scratch)
    assert [r["patient_id"] for r in week1.tables["outbox"].collect()] == ["B"]
    second = pipeline.Feeds(
        table(spark, "patient_intake", [intake_row("A", at="2026-10-11 08:00"), intake_row("C", at="2026-10-11 08:00")]),
        table(spark, "vip_arrivals", []), table(spark, "outreach_outcomes_raw", []),
    )
    later = RunParams(campaign_id="C1", week_num=2, as_of=dt.date(2026, 10, 12), run_ts=dt.datetime(2026, 10, 12, 8))
    week2 = pipeline.run_week(spark, second, _state(spark, week1.tables["fact_campaign_dispatch"]), later, scratch)
    assert [r["patient_id"] for r in week2.tables["outbox"].collect()] == ["C"]
    assert week2.tables["patient_intake"].count() == 2 and week2.tables["patient_universe"].count() == 3


def test_a_week_over_its_cap_sends_nothing(spark, scratch):
    ledger = table(spark, "dispatch_ledger", [ledger_row(f"P{k}", 1, "PLANNED") for k in range(3)])
    state = _state(spark, ledger)
    state.calendar = table(spark, "campaign_weeks", calendar_rows(weekly=2))
    result = pipeline.run_week(spark, pipeline.Feeds(*sample_feeds(spark)), state, PARAMS, scratch)
    assert not result.blocked_by and result.tables["outbox"].count() == 0
    assert {tuple(r.hold_reasons[:2]) for r in result.tables["held"].collect()} == {("dq_weekly_cap", "dq_cumulative_cap")}


def test_nobody_is_texted_who_opted_out_since_the_plan(spark, scratch):
    """Messages planned in week 1 and never sent are looked at again in week 2."""
    planned = [ledger_row(p, 1, "PLANNED", dispatch_id=f"old-{p}") for p in ("A", "B", "C", "gone")] + [ledger_row("A", 1, "SENT", campaign="other")]
    feeds = pipeline.Feeds(
        table(spark, "patient_intake", [intake_row("A"), intake_row("B"), intake_row("C")]), table(spark, "vip_arrivals", []),
        table(spark, "outreach_outcomes_raw", [event_row("e", "A", "OPT_OUT", at="2026-10-11 10:00")]),
    )
    state = _state(spark, table(spark, "dispatch_ledger", planned))
    state.suppressions = table(spark, "suppression_list", [{"patient_id": "B"}, {"patient_id": "B"}])
    week2 = RunParams(campaign_id="C1", week_num=2, as_of=dt.date(2026, 10, 12), run_ts=dt.datetime(2026, 10, 12, 8))
    result = pipeline.run_week(spark, feeds, state, week2, scratch)
    assert [r.dispatch_id for r in result.tables["outbox"].collect()] == ["old-C"]
    held = {r.patient_id: r.hold_reasons for r in result.tables["held"].collect()}
    assert held == {"A": ["OPT_OUT"], "B": ["SUPPRESSION_LIST"], "gone": ["NOT_IN_UNIVERSE"]}
    assert _rows(result.tables["fact_campaign_dispatch"]) == _rows(state.ledger)


def test_replay_suppresses_displaces_and_refills(spark, scratch):
    """Two weeks of two places. A opts out before week 2, and VIP V arrives then."""
    intake = table(spark, "patient_intake", [intake_row(p, risk=risk, at="2026-10-01 08:00") for p, risk in zip("ABCDEF", (90.0, 80.0, 70.0, 60.0, 50.0, 40.0))] + [intake_row("V", tier="LOW", at="2026-10-01 08:00")])
    feeds = pipeline.Feeds(intake, table(spark, "vip_arrivals", [vip_row("V", at="2026-10-10 08:00")]), table(spark, "outreach_outcomes_raw", [event_row("o", "A", "OPT_OUT", at="2026-10-09 08:00")]))
    old = [ledger_row("A", 2, "PLANNED", rank=1), ledger_row("B", 2, "PLANNED", rank=2), ledger_row("F", 1, "SENT", rank=1)]
    calendar = table(spark, "campaign_weeks", [r | {"cumulative_target_count": 10} for r in calendar_rows(weekly=2, weeks=2)])
    got = pipeline.five_week_campaign(spark, feeds, calendar, table(spark, "dispatch_ledger", old), "C1", scratch).collect()
    assert {(r.week_num, r.patient_id, r.send_status) for r in got} == {
        (1, "F", "SENT"), (1, "C", "PLANNED"), (2, "A", "SUPPRESSED"), (2, "B", "PLANNED"), (2, "V", "PLANNED"),
    }
