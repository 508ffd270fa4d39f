"""Runnable jobs: each reads the pipeline's tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
table per name (``patient_intake.parquet``, ``dispatch_ledger.parquet``, ...).
Run parameters (campaign, week, clock) come from ``RunParams``; jobs that
change state write it under the session's shared work folder and return the
new state read back.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachplan.config import RunParams
from reachplan.plans import (
    audience,
    booking_times,
    break_points,
    dispatch,
    drift,
    engagement,
    gate,
    gold,
    grouped_report,
    history,
    pipeline,
    propensity,
    quality,
    reports,
    same_patients,
    shared_phones,
    silver,
    week_assignment,
)
from reachplan.plans import reminder_effect as effects
from reachplan.session import apply_session_conf, state_dir, work_dir
from reachplan.sources import landing, schemas
from reachplan.sources.messages import parse_intake_messages
from reachplan.sources.tables import read_layer, read_table, table_path, write_layer

DEFAULT = RunParams()
# Send-time runs happen later on the run day than planning runs.
SEND_TIME = dt.datetime(2026, 10, 19, 12, 0, 0)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_outcomes(read_table(spark, data_dir, "outreach_outcomes_raw"))


def universe(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    return silver.patient_universe(
        read_table(spark, data_dir, "patient_intake"),
        read_table(spark, data_dir, "vip_arrivals"),
        clean_events(spark, data_dir),
        params.as_of,
        params.rules,
    )


def scored(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    return silver.priority_scored(universe(spark, data_dir, params), params.run_ts, params.rules)


def silver_outreach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean outcome events: valid, normalised, one row per event id; replaces the silver table."""
    return pipeline.write_table(clean_events(spark, data_dir), work_dir(spark, "silver_outcomes"), "outreach_outcomes")


def patient_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per patient with contactability and eligibility; replaces the universe table."""
    return pipeline.write_once(universe(spark, data_dir), work_dir(spark, "universe"), schemas.PATIENT_UNIVERSE)


def priority_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every universe patient scored with the weighted priority formula; replaces the scored table."""
    return pipeline.write_once(scored(spark, data_dir), work_dir(spark, "scored"), schemas.PATIENT_PRIORITY_SCORED)


def candidates(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    return gold.dispatch_candidates(
        scored(spark, data_dir, params),
        read_table(spark, data_dir, "campaign_weeks"),
        read_table(spark, data_dir, "dispatch_ledger"),
        params.campaign_id,
        params.week_num,
        params.run_ts,
    )


def dispatch_candidates(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """The week's next batch under both caps, highest priority first; replaces the candidates table."""
    return pipeline.write_once(
        candidates(spark, data_dir, params), work_dir(spark, "candidates"), schemas.DISPATCH_LEDGER
    )


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Landing -------------------------------------------------------------------

def _land_job(spark: SparkSession, data_dir: str, table: str, name: str) -> DataFrame:
    apply_session_conf(spark)
    root = state_dir(spark, name)
    readable, rejected = landing.set_apart(spark.read.parquet(table_path(data_dir, table)), table)
    rejected.write.mode("append").parquet(f"{root}/rejected/{table}")
    landed = landing.land(readable, table, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return landing.append_to_bronze(spark, landed, table, f"{root}/landed/{table}")


def land_intake_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the intake feed to bronze, stamping rows without a landing time."""
    return _land_job(spark, data_dir, "patient_intake", "land_intake_feed")


def land_vip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the VIP arrival feed to bronze."""
    return _land_job(spark, data_dir, "vip_arrivals", "land_vip_feed")


def land_outcome_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the outcome event feed to bronze."""
    return _land_job(spark, data_dir, "outreach_outcomes_raw", "land_outcome_feed")


# Gold state ------------------------------------------------------------------

def campaign_calendar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the pediatric campaign's calendar from parameters and upsert it."""
    source = gold.campaign_calendar(spark, "FALL26_SMS_PEDS", dt.date(2026, 10, 19), weeks=5, weekly_cap=200)
    merged = gold.merge_campaign_calendar(_t(spark, data_dir, "campaign_weeks"), source)
    return pipeline.write_once(merged, work_dir(spark, "calendar"), schemas.CAMPAIGN_WEEKS)


def dispatch_ledger_append(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Write this run's candidates, then append the new ones to the ledger."""
    root, load = state_dir(spark, "ledger_append"), pipeline.load_name(params)
    written = pipeline.write_once(candidates(spark, data_dir, params), f"{root}/candidates/{load}", schemas.DISPATCH_LEDGER)
    return pipeline.append_dispatches(f"{root}/ledger", _t(spark, data_dir, "dispatch_ledger"), written, load)


def appointment_facts_upsert(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Upsert appointment events from clean outcomes into the fact table."""
    path = f"{state_dir(spark, 'facts')}/appointment_facts"
    return pipeline.upsert_facts(path, _t(spark, data_dir, "appointment_facts"), clean_events(spark, data_dir), pipeline.load_name(params))


def build_outbox(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Outbound SMS requests for the week's planned ledger rows."""
    outbox = gold.build_outbox(_t(spark, data_dir, "dispatch_ledger"), params.campaign_id, params.week_num)
    path = work_dir(spark, "outbox")
    outbox.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _feeds(spark: SparkSession, data_dir: str) -> pipeline.Feeds:
    return pipeline.Feeds(
        _t(spark, data_dir, "patient_intake"), _t(spark, data_dir, "vip_arrivals"),
        _t(spark, data_dir, "outreach_outcomes_raw"),
    )


def weekly_campaign_run(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """The scheduled weekly run end to end; returns the new dispatch ledger."""
    return _run_week(spark, data_dir, params).tables["fact_campaign_dispatch"]


def _run_week(spark: SparkSession, data_dir: str, params: RunParams) -> pipeline.RunResult:
    gold_tables = ("campaign_weeks", "dispatch_ledger", "appointment_facts", "suppression_list")
    state = pipeline.State(*[_t(spark, data_dir, name) for name in gold_tables])
    return pipeline.run_week(spark, _feeds(spark, data_dir), state, params, state_dir(spark, "weekly_run"))


def release_weekly_outbox(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """The weekly run's messages: those released to the outbox, and those held back with the reasons."""
    result = _run_week(spark, data_dir, params)
    if result.blocked_by:
        raise RuntimeError(f"no message was released, because checks failed: {', '.join(result.blocked_by)}")
    return result.tables["messages"]


def send_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send time for the week: recheck, backfill, outbox, receipts; returns the final ledger."""
    params = RunParams(run_ts=SEND_TIME)
    u = universe(spark, data_dir, params)
    s = silver.priority_scored(u, params.run_ts, params.rules)
    out = pipeline.send_cycle(
        spark, _t(spark, data_dir, "dispatch_ledger"), u, s, _t(spark, data_dir, "campaign_weeks"),
        _t(spark, data_dir, "send_receipts"), params, work_dir(spark, "send_cycle"),
    )
    return out["ledger"]


def five_week_campaign(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Replay the weekly job over all weeks of the campaign with time-sliced feeds."""
    return pipeline.five_week_campaign(
        spark, _feeds(spark, data_dir), _t(spark, data_dir, "campaign_weeks"),
        _t(spark, data_dir, "dispatch_ledger"), params.campaign_id, work_dir(spark, "five_weeks"),
        rules=params.rules,
    )


# Reports -------------------------------------------------------------------

def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row funnel of the patient universe."""
    return reports.eligibility_funnel(universe(spark, data_dir))


def ranked_queue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible patient in global priority order."""
    return reports.ranked_queue_report(scored(spark, data_dir))


def union_patient_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake and VIP rows stacked into one attribute feed."""
    return reports.union_patient_feeds(_t(spark, data_dir, "patient_intake"), _t(spark, data_dir, "vip_arrivals"))


def apply_suppressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked queue with suppression-list patients marked SUPPRESSED."""
    return dispatch.apply_suppressions(
        reports.ranked_queue(scored(spark, data_dir)), _t(spark, data_dir, "suppression_list")
    )


def resolve_backfill(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """The queue walked until ``limit`` patients are sent, skipping suppressed ones."""
    queue = dispatch.apply_suppressions(
        reports.ranked_queue(scored(spark, data_dir)), _t(spark, data_dir, "suppression_list")
    )
    return dispatch.resolve_backfill(queue, limit)


def pacing_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caps, reservations and selection limit per calendar week."""
    return gold.pacing_limit(_t(spark, data_dir, "campaign_weeks"), _t(spark, data_dir, "dispatch_ledger"))


def capacity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar week: planned and sent counts, remaining capacity, binding cap."""
    return reports.capacity_status(_t(spark, data_dir, "campaign_weeks"), _t(spark, data_dir, "dispatch_ledger"))


def dispatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows with running capacity and a readable selection basis."""
    return reports.dispatch_audit(_t(spark, data_dir, "dispatch_ledger"), _t(spark, data_dir, "campaign_weeks"))


def mask_phi_universe(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Masked reporting copy of the universe, written for reporting.

    Pseudonyms depend on a secret ``key``, from the caller or the session's
    ``spark.reachplan.mask.key``. Without one a random key is used and forgotten:
    such a copy can't be joined to another, and nobody can rebuild its pseudonyms.
    """
    key = key or spark.conf.get("spark.reachplan.mask.key", None) or secrets.token_hex(32)
    masked = reports.mask_phi(universe(spark, data_dir), key)
    path = work_dir(spark, "masked_universe")
    masked.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def outreach_report_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily outreach results per campaign."""
    return reports.outreach_report_daily(clean_events(spark, data_dir))


def outreach_report_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly outreach results per calendar week."""
    return reports.outreach_report_weekly(clean_events(spark, data_dir), _t(spark, data_dir, "campaign_weeks"))


def deliverability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts and shares by campaign, type and vendor code."""
    return reports.deliverability_report(clean_events(spark, data_dir))


def campaign_week_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caps and reservations beside observed sends, bookings and opt-outs."""
    return reports.campaign_week_scorecard(
        _t(spark, data_dir, "campaign_weeks"), _t(spark, data_dir, "dispatch_ledger"), clean_events(spark, data_dir)
    )


def approx_patients_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients messaged per campaign and day."""
    return reports.approx_patients_reached(clean_events(spark, data_dir))


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score percentiles of eligible patients per tier."""
    return reports.score_quantiles(scored(spark, data_dir))


# Dispatch operations ---------------------------------------------------------

def _plan(spark: SparkSession, data_dir: str, params: RunParams) -> DataFrame:
    return dispatch.plan_campaign(
        scored(spark, data_dir, params), _t(spark, data_dir, "campaign_weeks"),
        _t(spark, data_dir, "dispatch_ledger"), params.campaign_id, params.run_ts,
    )


def plan_campaign(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Plan all weeks of the campaign from one ranking, then append to the ledger."""
    plan = _plan(spark, data_dir, params)
    root = work_dir(spark, "plan_campaign")
    cols = [f.name for f in schemas.DISPATCH_LEDGER.fields if f.name != "suppression_reason"]
    planned = pipeline.write_once(
        plan.withColumn("suppression_reason", F.lit(None).cast("string")), f"{root}/planned", schemas.DISPATCH_LEDGER
    )
    pipeline.write_table(
        gold.append_new_dispatches(_t(spark, data_dir, "dispatch_ledger"), planned), f"{root}/ledger", "dispatch_ledger"
    )
    return planned.select(*cols)


def displace_for_vips(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Let waiting VIPs take free slots, then displace lowest-priority planned rows."""
    return dispatch.displace_for_vips(
        _t(spark, data_dir, "dispatch_ledger"), _written(scored(spark, data_dir, params), "scores_for_vips"),
        _t(spark, data_dir, "campaign_weeks"), params.campaign_id, params.week_num, params.run_ts,
    )


def recheck_at_send(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Suppress the week's planned rows whose patient is no longer eligible."""
    out = dispatch.recheck_at_send(
        _t(spark, data_dir, "dispatch_ledger"), universe(spark, data_dir, params),
        params.campaign_id, params.week_num, params.rules,
    )
    return pipeline.write_table(out, work_dir(spark, "recheck"), "dispatch_ledger")


def backfill_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """New planned rows refilling the week's free capacity."""
    params = RunParams(run_ts=SEND_TIME)
    ledger = _t(spark, data_dir, "dispatch_ledger")
    rows = dispatch.backfill_vacancies(
        ledger, scored(spark, data_dir, params),
        _t(spark, data_dir, "campaign_weeks"), params.campaign_id, params.week_num, params.run_ts,
    )
    root = work_dir(spark, "backfill")
    added = pipeline.write_once(rows, f"{root}/rows", schemas.DISPATCH_LEDGER)
    pipeline.write_table(ledger.unionByName(added), f"{root}/ledger", "dispatch_ledger")
    return added


def merge_send_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest vendor receipt per dispatch id to planned rows."""
    out = dispatch.merge_send_results(_t(spark, data_dir, "dispatch_ledger"), _t(spark, data_dir, "send_receipts"))
    return pipeline.write_table(out, work_dir(spark, "receipts"), "dispatch_ledger")


def select_with_high_floor(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """The week's batch with a guaranteed share of HIGH-tier slots."""
    # Several selections read the scores, so they are written first.
    scores = pipeline.write_once(scored(spark, data_dir, params), work_dir(spark, "scored"), schemas.PATIENT_PRIORITY_SCORED)
    return dispatch.select_with_high_floor(
        scores, _t(spark, data_dir, "campaign_weeks"),
        _t(spark, data_dir, "dispatch_ledger"), params.campaign_id, params.week_num,
    )


def reconcile_late_outcomes(spark: SparkSession, data_dir: str,
                            split_at: dt.datetime = dt.datetime(2026, 11, 1)) -> DataFrame:
    """Fold the deliveries landed after ``split_at`` into the clean table built before it."""
    raw = _t(spark, data_dir, "outreach_outcomes_raw")
    before = F.coalesce(F.col("_ingested_at") < F.lit(split_at).cast("timestamp"), F.lit(False))
    current = silver.silver_outcomes(raw.filter(before))
    out = silver.reconcile_late_outcomes(current, raw.filter(~before))
    path = work_dir(spark, "reconciled")
    write_layer(out, path, mode="overwrite", partition_ts="event_ts", cluster_by=schemas.CLUSTER_BY["outreach_outcomes"])
    full = T.StructType(schemas.OUTREACH_OUTCOMES.fields + [T.StructField("is_late", T.BooleanType())])
    return read_layer(spark, path, full, "event_ts")


# Quality ---------------------------------------------------------------------

def _checks_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The tables the checks read; silver is written once, since a dozen checks read it."""
    clean = silver_outreach_outcomes(spark, data_dir)
    u = silver.patient_universe(
        _t(spark, data_dir, "patient_intake"), _t(spark, data_dir, "vip_arrivals"), clean, DEFAULT.as_of, DEFAULT.rules
    )
    u = pipeline.write_once(u, work_dir(spark, "universe"), schemas.PATIENT_UNIVERSE)
    return {
        "intake": _t(spark, data_dir, "patient_intake"),
        "vip": _t(spark, data_dir, "vip_arrivals"),
        "raw": _t(spark, data_dir, "outreach_outcomes_raw"),
        "clean": clean,
        "universe": u,
        "scored": silver.priority_scored(u, DEFAULT.run_ts, DEFAULT.rules),
        "ledger": _t(spark, data_dir, "dispatch_ledger"),
        "calendar": _t(spark, data_dir, "campaign_weeks"),
    }


def dq_intake_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake rows repeated on patient, intake time and source system."""
    return quality.dq_intake_duplicates(_t(spark, data_dir, "patient_intake"))


def dq_intake_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake rows missing the batch id, intake time or patient id."""
    return quality.dq_intake_missing_keys(_t(spark, data_dir, "patient_intake"))


def dq_consent_without_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake rows granting SMS consent without a valid phone, over all history."""
    return quality.dq_consent_without_phone(_t(spark, data_dir, "patient_intake"))


def dq_vip_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIP arrivals repeated on patient and arrival time."""
    return quality.dq_vip_duplicates(_t(spark, data_dir, "vip_arrivals"))


def dq_outcome_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw outcome rows missing event id, time, patient or type."""
    return quality.dq_outcome_missing_keys(_t(spark, data_dir, "outreach_outcomes_raw"))


def dq_outcome_not_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events with a missing field or an unnormalised type."""
    return quality.dq_outcome_not_normalized(clean_events(spark, data_dir))


def dq_outcome_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean event ids held by more than one row."""
    return quality.dq_outcome_duplicates(clean_events(spark, data_dir))


def dq_universe_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients holding more than one universe row."""
    return quality.dq_universe_duplicates(universe(spark, data_dir))


def dq_universe_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe rows missing patient, tier, consent, do-not-contact or phone flag."""
    return quality.dq_universe_missing_fields(universe(spark, data_dir))


def dq_eligible_uncontactable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible patients whose consent, do-not-contact flag or phone forbids contact."""
    return quality.dq_eligible_uncontactable(universe(spark, data_dir))


def dq_score_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows missing patient, tier, tier rank or score."""
    return quality.dq_score_missing_fields(scored(spark, data_dir))


def dq_eligible_but_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible patients who opted out or already booked."""
    return quality.dq_eligible_but_blocked(universe(spark, data_dir))


def dq_dispatch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows repeated on campaign, week and patient."""
    return quality.dq_dispatch_duplicates(_t(spark, data_dir, "dispatch_ledger"))


def dq_weekly_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar weeks whose planned and sent rows exceed the weekly cap."""
    return quality.dq_weekly_cap(_t(spark, data_dir, "dispatch_ledger"), _t(spark, data_dir, "campaign_weeks"))


def dq_cumulative_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar weeks whose running planned and sent total exceeds the cumulative cap."""
    return quality.dq_cumulative_cap(_t(spark, data_dir, "dispatch_ledger"), _t(spark, data_dir, "campaign_weeks"))


def dq_sent_not_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent ledger rows whose patient is not eligible or not scored."""
    return quality.dq_sent_not_eligible(_t(spark, data_dir, "dispatch_ledger"), scored(spark, data_dir))


def dq_dispatch_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows missing campaign, week, patient or dispatch id."""
    return quality.dq_dispatch_missing_keys(_t(spark, data_dir, "dispatch_ledger"))


def dq_dispatch_bad_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned or sent rows whose tier is missing or not VIP or HIGH."""
    return quality.dq_dispatch_bad_tier(_t(spark, data_dir, "dispatch_ledger"))


def dq_missing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppressed rows never backfilled while their week has capacity."""
    return quality.dq_missing_backfill(_t(spark, data_dir, "dispatch_ledger"), _t(spark, data_dir, "campaign_weeks"))


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status row per check across all layers, written for alerting."""
    summary = quality.dq_summary(spark, _checks_inputs(spark, data_dir))
    return pipeline.write_once(summary, work_dir(spark, "dq_summary"), quality.SUMMARY_SCHEMA)


def quarantine_outcome_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw outcome rows tagged with broken rules; accepted and rejected rows written apart."""
    tagged = quality.quarantine_outcome_rows(_t(spark, data_dir, "outreach_outcomes_raw"))
    return _write_quarantine(spark, tagged, "quarantine_outcomes")


def quarantine_intake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw intake rows tagged with missing required fields; split into accepted and quarantined."""
    tagged = quality.quarantine_intake_rows(_t(spark, data_dir, "patient_intake"))
    return _write_quarantine(spark, tagged, "quarantine_intake")


def _write_quarantine(spark: SparkSession, tagged: DataFrame, name: str) -> DataFrame:
    """Write accepted and rejected rows apart (one partition each) and return both, tagged."""
    root = work_dir(spark, name)
    tagged.write.mode("overwrite").partitionBy("is_valid").parquet(root)
    return spark.read.schema(tagged.schema).parquet(root).select(*tagged.columns)


def booking_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible patient's learned chance of booking within 14 days of an SMS."""
    feeds = _feeds(spark, data_dir)
    return propensity.booking_propensity(clean_events(spark, data_dir), scored(spark, data_dir), feeds.intake, feeds.vip).scores


def suppression_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign week: reservations lost at send time and the rows that refilled them."""
    return reports.suppression_audit(_t(spark, data_dir, "dispatch_ledger"))


def patient_contact_history(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Per patient: message counts, first and last send, latest outcome and days since the last send."""
    return reports.patient_contact_history(clean_events(spark, data_dir), params.as_of)


def presend_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned messages, released to the outbox or held with the checks they fail; written apart."""
    gated = gate.presend_gate(_t(spark, data_dir, "dispatch_ledger"), _t(spark, data_dir, "campaign_weeks"))
    root = work_dir(spark, "presend_gate")
    gated.write.partitionBy("released").parquet(root)
    return spark.read.schema(gated.schema).parquet(root).select(*gated.columns)


def patient_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a patient's tier, consent, do-not-contact flag and phone stayed the same."""
    periods = history.patient_record_history(_t(spark, data_dir, "patient_intake"))
    return pipeline.write_once(periods, work_dir(spark, "record_history"), periods.schema)


def contact_compliance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts sent although the record at that moment or an earlier opt-out forbade it."""
    return history.contact_compliance_audit(_t(spark, data_dir, "patient_intake"), clean_events(spark, data_dir))


def response_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies, clicks, bookings and opt-outs with the text before each."""
    return history.response_attribution(clean_events(spark, data_dir))


def land_intake_messages(messages: DataFrame, root: str, landed_at: dt.datetime) -> DataFrame:
    """Append accepted JSON messages to bronze under ``root`` and write the others with text and reason.

    Returns every message of this delivery as a typed row with its ``reject_reason``.
    """
    spark = messages.sparkSession
    parsed = parse_intake_messages(messages)
    delivery = f"{work_dir(spark, 'intake_messages')}/parsed"
    parsed.write.parquet(delivery)
    parsed = spark.read.schema(parsed.schema).parquet(delivery)
    accepted = landing.land(parsed.where("reject_reason IS NULL"), "patient_intake", landed_at)
    landing.append_to_bronze(spark, accepted, "patient_intake", f"{root}/landed/patient_intake")
    parsed.where("reject_reason IS NOT NULL").select("raw_record", "reject_reason").write.mode("append").parquet(
        f"{root}/rejected/intake_messages"
    )
    return parsed.drop("raw_record")


# Suppression across patients, and effects of texts ----------------------------

def _written(df: DataFrame, name: str) -> DataFrame:
    return pipeline.write_once(df, work_dir(df.sparkSession, name), df.schema)


def shared_phone_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone covered by an opt-out, with all who share a phone; written as a suppression list."""
    found = shared_phones.shared_phone_suppression(_t(spark, data_dir, "patient_intake"), clean_events(spark, data_dir))
    return _written(found, "phone_suppression")


def time_to_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of texted patients who have booked by each day after the text."""
    return booking_times.time_to_booking(_written(clean_events(spark, data_dir), "clean_events"))


def possible_same_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of patient ids that are probably one person, and opt-outs that only one of them has."""
    return same_patients.possible_same_patients(_t(spark, data_dir, "patient_intake"), clean_events(spark, data_dir))


def reminder_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings that a text caused, with an interval."""
    return effects.reminder_effect(_t(spark, data_dir, "patient_intake"), clean_events(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients reached, booked and not opted out up to each campaign week, from written daily summaries."""
    daily = _written(audience.daily_audience(clean_events(spark, data_dir)), "daily_audience")
    return audience.audience_overlap(daily, audience.campaign_to_date(_t(spark, data_dir, "campaign_weeks")), ["campaign_id", "week_num"])


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake deliveries whose values have shifted, from written summaries of each delivery."""
    return drift.feed_drift(_written(drift.delivery_summaries(_t(spark, data_dir, "patient_intake")), "delivery_summaries"))


def delivery_break_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods with a steady share of undelivered texts."""
    return break_points.delivery_break_points(clean_events(spark, data_dir))


def grouped_report_k_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outreach status by visit gap and medical history, at least 11 patients to a group; written for outside readers."""
    return _written(grouped_report.grouped_report(universe(spark, data_dir)), "grouped_report")


def assign_weeks_by_need(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """The week in which a text does each patient most good, under all caps of the remaining weeks."""
    scores = _written(scored(spark, data_dir, params), "scores_by_need")
    calendar, ledger = _t(spark, data_dir, "campaign_weeks"), _t(spark, data_dir, "dispatch_ledger")
    return week_assignment.assign_weeks_by_need(scores, calendar, ledger, params.campaign_id, params.as_of, params.rules)


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients by day of their first text, and what they did since."""
    return engagement.engagement_funnel(clean_events(spark, data_dir))


def recover_unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of unknown patients with the patient they probably belong to."""
    return engagement.recover_unmatched_events(_written(clean_events(spark, data_dir), "clean_events"), universe(spark, data_dir))


def call_center_load(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Bookings per day that sent and planned texts will bring."""
    ledger, calendar = _t(spark, data_dir, "dispatch_ledger"), _t(spark, data_dir, "campaign_weeks")
    return engagement.call_center_load(ledger, _plan(spark, data_dir, params), time_to_booking(spark, data_dir), calendar, params.campaign_id)
