"""Record periods, the compliance audit and response tracing on worked examples."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import event_row, intake_row, table, ts
from reachplan.operators.running import running
from reachplan.plans import history
from reachplan.plans.silver import silver_outcomes


def _events(spark, *rows):
    return silver_outcomes(table(spark, "outreach_outcomes_raw", list(rows)))


def test_a_returning_value_starts_a_new_period(spark):
    day = lambda k, **other: intake_row("A", phone="+13105550001", at=f"2026-09-0{k} 08:00", **other)
    rows = [day(1), day(2, tier="high"), day(3, dnc=True), day(3, dnc=True), day(4), day(5, consent=None), day(6, consent=None)]
    got = history.patient_record_history(table(spark, "patient_intake", rows)).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.version_count) for r in got] == [(1, 3, 2), (3, 4, 1), (4, 5, 1), (5, None, 2)]
    assert [r.do_not_contact for r in got] == [False, True, False, False]


def test_rows_of_one_time_count_as_the_strictest(spark):
    same = dict(at="2026-09-01 08:00", ingested="2026-09-01 09:00", phone="+13105550001")
    rows = [intake_row("A", **same), intake_row("A", dnc=True, **same), intake_row("A", dnc=None, **same)]
    assert history.record_versions(table(spark, "patient_intake", rows)).first().do_not_contact is True


def test_sends_are_judged_by_what_was_known_then(spark):
    intake = table(spark, "patient_intake", [
        intake_row("A", at="2026-09-02 08:00"), intake_row("A", dnc=True, consent=None, at="2026-09-04 08:00"), intake_row("B", at="2026-09-01 08:00"),
    ])
    clean = _events(
        spark,
        event_row("before any record", "A", "SENT", at="2026-09-01 08:00"),
        event_row("allowed", "A", "SENT", at="2026-09-03 08:00"),
        event_row("at the change", "A", "SENT", at="2026-09-04 08:00"),
        event_row("same moment as opt-out", "B", "SENT", at="2026-09-05 08:00"),
        event_row("o", "B", "OPT_OUT", at="2026-09-05 08:00", campaign=None),
        event_row("after opt-out", "B", "SENT", at="2026-09-06 08:00"),
    )
    got = {r.event_id: (r.violations, r.last_opt_out_ts) for r in history.contact_compliance_audit(intake, clean).collect()}
    assert got == {
        "before any record": (["NO_RECORD"], None),
        "at the change": (["DO_NOT_CONTACT", "NO_CONSENT"], None),
        "after opt-out": (["OPT_OUT"], ts("2026-09-05 08:00")),
    }


def test_a_response_belongs_to_the_latest_send_of_its_campaign(spark):
    clean = _events(
        spark,
        event_row("s1", "A", "SENT", at="2026-09-01 08:00"),
        event_row("s2", "A", "SENT", at="2026-09-02 08:00"),
        event_row("s3", "A", "SENT", at="2026-09-02 08:00"),
        event_row("other", "A", "SENT", at="2026-09-02 09:00", campaign=None),
        event_row("a0", "A", "CLICKED", at="2026-09-02 08:00"),
        event_row("r", "A", "REPLIED", at="2026-09-02 08:01"),
        event_row("n", "A", "OPT_OUT", at="2026-09-03 09:00", campaign=None),
        event_row("x", "B", "SCHEDULED", at="2026-09-03 09:00"),
    )
    got = {r.event_id: (r.sends_before, r.send_event_id, r.seconds_to_response) for r in history.response_attribution(clean).collect()}
    assert got == {"a0": (3, "s3", 0.0), "r": (3, "s3", 60.0), "n": (1, "other", 86400.0), "x": (0, None, None)}


def test_a_patient_with_most_events_is_spread_over_tasks(spark):
    """Ranges of the timeline hold parts of the patient, and later texts still see the first range's opt-out."""
    events = [event_row("out", "hot", "OPT_OUT", at="2026-10-01 00:00")]
    events += [event_row(f"e{k:04}", "hot", "SENT" if k % 2 else "REPLIED", at=f"2026-10-{2 + k // 1440:02} {k // 60 % 24:02}:{k % 60:02}") for k in range(2000)]
    clean = silver_outcomes(table(spark, "outreach_outcomes_raw", events + [event_row("x", "other", "SENT")]))
    timeline = running(clean, ["patient_id"], ["event_ts"], {"n": ("sum", F.lit(1))}).select("n", F.spark_partition_id().alias("task"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would all be put in one task again
    try:
        tasks = timeline.groupBy("task").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert timeline.agg(F.max("n")).first()[0] == 2001 and max(r["count"] for r in tasks) < 1500
    found = history.contact_compliance_audit(table(spark, "patient_intake", []), clean).where("patient_id = 'hot'")
    assert found.count() == 1000 and found.where("last_opt_out_ts is null").count() == 0
    replies = history.response_attribution(clean).where("event_type = 'REPLIED'").orderBy("event_ts").collect()
    assert [r.sends_before for r in replies] == list(range(1000))
