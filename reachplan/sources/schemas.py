"""Declared schemas of every table the pipeline reads or writes.

Feeds are always read under these schemas, never inferred, so a file with a
drifted column type fails loudly instead of silently changing the pipeline.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, D, L, B, DB = (
    T.StringType(),
    T.TimestampType(),
    T.DateType(),
    T.LongType(),
    T.BooleanType(),
    T.DoubleType(),
)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


PATIENT_INTAKE = _struct(
    ("intake_batch_id", S),
    ("intake_ts", TS),
    ("patient_id", S),
    ("source_system", S),
    ("risk_tier", S),
    ("risk_score_raw", DB),
    ("consent_sms", B),
    ("do_not_contact", B),
    ("phone_e164", S),
    ("last_pcp_visit_dt", D),
    ("chronic_condition_count", L),
    ("no_show_count_12m", L),
    ("preferred_language", S),
    ("payload_json", S),
    ("_ingested_at", TS),
)

VIP_ARRIVALS = _struct(
    ("arrival_batch_id", S),
    ("arrival_ts", TS),
    ("patient_id", S),
    ("risk_tier", S),
    ("vip_reason", S),
    ("payload_json", S),
    ("_ingested_at", TS),
)

OUTREACH_OUTCOMES_RAW = _struct(
    ("event_id", S),
    ("event_ts", TS),
    ("patient_id", S),
    ("campaign_id", S),
    ("event_type", S),
    ("event_subtype", S),
    ("vendor_status_code", S),
    ("appointment_id", S),
    ("appointment_dt", TS),
    ("event_payload_json", S),
    ("_ingested_at", TS),
)

OUTREACH_OUTCOMES = T.StructType(
    [f for f in OUTREACH_OUTCOMES_RAW.fields if f.name != "event_payload_json"]
)

CAMPAIGN_WEEKS = _struct(
    ("campaign_id", S),
    ("week_num", L),
    ("week_start_date", D),
    ("week_end_date", D),
    ("cumulative_target_pct", DB),
    ("cumulative_target_count", L),
    ("weekly_target_count", L),
)

DISPATCH_LEDGER = _struct(
    ("dispatch_id", S),
    ("campaign_id", S),
    ("week_num", L),
    ("dispatch_ts", TS),
    ("patient_id", S),
    ("risk_tier", S),
    ("weighted_priority_score", DB),
    ("selected_rank", L),
    ("send_status", S),
    ("suppression_reason", S),
)

SEND_RECEIPTS = _struct(
    ("receipt_id", S),
    ("dispatch_id", S),
    ("receipt_ts", TS),
    ("status_code", L),
)

SUPPRESSION_LIST = _struct(
    ("patient_id", S),
    ("suppression_reason", S),
    ("listed_ts", TS),
)

APPOINTMENT_FACTS = _struct(
    ("outcome_id", S),
    ("campaign_id", S),
    ("patient_id", S),
    ("event_ts", TS),
    ("event_type", S),
    ("appointment_id", S),
    ("appointment_dt", TS),
)

PATIENT_UNIVERSE = _struct(
    ("patient_id", S),
    ("snapshot_ts", TS),
    ("risk_tier", S),
    ("risk_score_raw", DB),
    ("consent_sms", B),
    ("do_not_contact", B),
    ("phone_e164", S),
    ("last_pcp_visit_dt", D),
    ("chronic_condition_count", L),
    ("no_show_count_12m", L),
    ("preferred_language", S),
    ("is_vip_arrival", B),
    ("vip_reason", S),
    ("is_valid_phone", B),
    ("days_since_pcp_visit", L),
    ("has_opted_out", B),
    ("already_scheduled", B),
    ("is_eligible", B),
)

PATIENT_PRIORITY_SCORED = _struct(
    ("scored_ts", TS),
    ("patient_id", S),
    ("risk_tier", S),
    ("is_eligible", B),
    ("risk_tier_rank", L),
    ("risk_score_raw", DB),
    ("days_since_pcp_visit", L),
    ("chronic_condition_count", L),
    ("no_show_count_12m", L),
    ("weighted_priority_score", DB),
)

# Feeds and state tables by their table names.
TABLES: dict[str, T.StructType] = {
    "patient_intake": PATIENT_INTAKE,
    "vip_arrivals": VIP_ARRIVALS,
    "outreach_outcomes_raw": OUTREACH_OUTCOMES_RAW,
    "campaign_weeks": CAMPAIGN_WEEKS,
    "dispatch_ledger": DISPATCH_LEDGER,
    "send_receipts": SEND_RECEIPTS,
    "suppression_list": SUPPRESSION_LIST,
    "appointment_facts": APPOINTMENT_FACTS,
}

# Event-time column of each append-only table; bronze and fact tables are
# partitioned by its UTC day.
EVENT_TIME = {
    "patient_intake": "intake_ts",
    "vip_arrivals": "arrival_ts",
    "outreach_outcomes_raw": "event_ts",
    "outreach_outcomes": "event_ts",
    "dispatch_ledger": "dispatch_ts",
    "appointment_facts": "event_ts",
}

# Sort keys within each written file, so Parquet min/max statistics let readers
# skip row groups; they also split a heavy day across several writer tasks.
CLUSTER_BY = {
    "patient_intake": ("risk_tier", "patient_id"),
    "vip_arrivals": ("patient_id",),
    "outreach_outcomes_raw": ("campaign_id", "patient_id"),
    "outreach_outcomes": ("campaign_id", "patient_id"),
    "dispatch_ledger": ("campaign_id", "week_num", "risk_tier", "patient_id"),
    "appointment_facts": ("campaign_id", "patient_id"),
}


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
