"""A further run adds its own files to the ledger and the facts, and leaves all others in place."""

from __future__ import annotations

import pathlib

from builders import event_row, ledger_row, table, ts
from reachplan.plans import pipeline, silver


def files(folder):
    return {p: p.stat().st_mtime_ns for p in pathlib.Path(folder).rglob("*.parquet")}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ledger_runs_write_only_new_rows(spark, scratch):
    old = [ledger_row(p, 1, "SENT", at=f"2026-10-0{k} 08:00") for k, p in enumerate("ABC", 1)] + [ledger_row("A", 1, "SENT")]
    ledger = table(spark, "dispatch_ledger", old)
    batch = lambda *patients: table(spark, "dispatch_ledger", [ledger_row(p, 1, "PLANNED", at="2026-10-09 08:00") for p in patients])
    first = rows(pipeline.append_dispatches(scratch, ledger, batch("A", "D"), "1"))
    assert len(first) == 5
    before = files(scratch)
    second = pipeline.append_dispatches(scratch, ledger, batch("A", "D", "E"), "2")
    assert len(rows(second)) == 6 and set(first) < set(rows(second))
    after = files(scratch)
    assert before.items() < after.items() and len(after) == len(before) + 1
    assert rows(pipeline.append_dispatches(scratch, ledger, batch("A", "D", "E"), "2")) == rows(second) and files(scratch) == after


def test_facts_runs_write_only_changed_rows(spark, scratch):
    clean = lambda *events: silver.silver_outcomes(table(spark, "outreach_outcomes_raw", list(events)))
    facts = table(spark, "appointment_facts", [dict(outcome_id=k, patient_id="P", event_ts=ts("2026-10-01 08:00"), event_type="SCHEDULED") for k in ("kept", "moved")])
    events = [event_row("moved", "P", "CANCELLED", at="2026-10-05 08:00"), event_row("new", "Q", "SCHEDULED", at="2026-10-06 08:00"), event_row("s", "Q", "SENT")]
    first = {r.outcome_id: r.event_type for r in pipeline.upsert_facts(scratch, facts, clean(*events), "1").collect()}
    assert first == {"kept": "SCHEDULED", "moved": "CANCELLED", "new": "SCHEDULED"}
    before = files(scratch)
    second = pipeline.upsert_facts(scratch, facts, clean(*events, event_row("later", "Q", "SCHEDULED", at="2026-10-07 08:00")), "2")
    assert {r.outcome_id for r in second.collect()} == {*first, "later"} and second.count() == 4
    added = files(scratch).items() - before.items()
    assert before.items() < files(scratch).items() and sum(spark.read.parquet(str(p)).count() for p, _ in added) == 1
