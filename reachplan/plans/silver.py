"""Silver layer: clean outcome events, the patient universe and priority scores.

Each function is a pure DataFrame transformation of bronze (or silver) input;
writing the result is left to the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachplan.config import OPT_OUT, SCHEDULED, CampaignRules
from reachplan.functions.columns import (
    blank_to_null,
    days_since,
    eligibility,
    is_valid_phone,
    priority_score,
    resolve_tier,
    tier_rank,
    trim_ws,
)
from reachplan.operators.relational import latest_per_key
from reachplan.sources import schemas


def outcome_validity(raw_type: str = "event_type"):
    """Predicate of a raw outcome row that may enter the clean table."""
    return (
        F.col("event_id").isNotNull()
        & F.col("event_ts").isNotNull()
        & F.col("patient_id").isNotNull()
        & F.col(raw_type).isNotNull()
        & (trim_ws(raw_type) != "")
    )


def normalize_outcomes(raw: DataFrame) -> DataFrame:
    """Valid raw events with normalised text fields; the payload is dropped.

    The type is trimmed of all white space and upper-cased; subtype, vendor
    status code and appointment id are trimmed, with blanks as NULL. Ids are
    left exactly as delivered.
    """
    return raw.filter(outcome_validity()).select(
        "event_id",
        "event_ts",
        "patient_id",
        "campaign_id",
        F.upper(trim_ws("event_type")).alias("event_type"),
        blank_to_null("event_subtype").alias("event_subtype"),
        blank_to_null("vendor_status_code").alias("vendor_status_code"),
        blank_to_null("appointment_id").alias("appointment_id"),
        "appointment_dt",
        "_ingested_at",
    )


def latest_delivery_order() -> list:
    """Newest delivery first: landing time (NULL oldest), then event time; content breaks exact ties."""
    return [
        F.col("_ingested_at").desc_nulls_last(),
        F.col("event_ts").desc_nulls_last(),
        F.col("event_type").desc_nulls_last(),
        F.col("event_subtype").desc_nulls_last(),
        F.col("vendor_status_code").desc_nulls_last(),
        F.col("appointment_id").desc_nulls_last(),
        F.col("campaign_id").desc_nulls_last(),
        F.col("patient_id").desc_nulls_last(),
        F.col("appointment_dt").desc_nulls_last(),
    ]


def silver_outcomes(raw: DataFrame) -> DataFrame:
    """Clean events: valid rows only, normalised, one row per ``event_id`` (latest delivery).

    Filtering happens before deduplication, so an invalid redelivery (say a blank
    type) never replaces a valid row. Deduplication shuffles on ``event_id``,
    which redeliveries make only slightly repeated, so no key is hot.
    """
    return latest_per_key(normalize_outcomes(raw), ["event_id"], latest_delivery_order()).select(
        *schemas.names(schemas.OUTREACH_OUTCOMES)
    )


def outcome_flags(clean: DataFrame) -> DataFrame:
    """Per patient: ever opted out, ever scheduled (any campaign, any time)."""
    return clean.groupBy("patient_id").agg(
        F.bool_or(F.col("event_type") == OPT_OUT).alias("has_opted_out"),
        F.bool_or(F.col("event_type") == SCHEDULED).alias("already_scheduled"),
    )


_INTAKE_FIELDS = [
    "risk_tier",
    "risk_score_raw",
    "consent_sms",
    "do_not_contact",
    "phone_e164",
    "last_pcp_visit_dt",
    "chronic_condition_count",
    "no_show_count_12m",
    "preferred_language",
]


def _intake_struct_type() -> T.StructType:
    s = schemas.PATIENT_INTAKE
    return T.StructType(
        [T.StructField("ts", T.TimestampType()), T.StructField("ing", T.TimestampType())]
        + [T.StructField(n, s[n].dataType) for n in _INTAKE_FIELDS]
    )


def _vip_struct_type() -> T.StructType:
    return T.StructType(
        [
            T.StructField("ts", T.TimestampType()),
            T.StructField("ing", T.TimestampType()),
            T.StructField("risk_tier", T.StringType()),
            T.StructField("vip_reason", T.StringType()),
        ]
    )


def latest_intake(intake: DataFrame) -> DataFrame:
    """One row per patient: the newest intake row (intake time, then landing time, NULL oldest)."""
    return (
        intake.groupBy("patient_id")
        .agg(F.max(F.struct(F.col("intake_ts").alias("ts"), F.col("_ingested_at").alias("ing"), *_INTAKE_FIELDS)).alias("i"))
        .select("patient_id", F.col("i.ts").alias("intake_ts"), F.col("i.ing").alias("_ingested_at"),
                *[F.col(f"i.{n}").alias(n) for n in _INTAKE_FIELDS])
    )


def latest_vip(vip: DataFrame) -> DataFrame:
    """One row per patient: the newest VIP arrival (arrival time, then landing time, NULL oldest)."""
    return (
        vip.groupBy("patient_id")
        .agg(F.max(F.struct(F.col("arrival_ts").alias("ts"), F.col("_ingested_at").alias("ing"), "risk_tier",
                            "vip_reason")).alias("v"))
        .select("patient_id", F.col("v.ts").alias("arrival_ts"), F.col("v.ing").alias("_ingested_at"),
                F.col("v.risk_tier").alias("risk_tier"), F.col("v.vip_reason").alias("vip_reason"))
    )


def patient_universe(intake: DataFrame, vip: DataFrame, clean: DataFrame, as_of: dt.date,
                     rules: CampaignRules | None = None) -> DataFrame:
    """One current row per patient seen in the intake or VIP feed, with eligibility.

    The latest intake row (by intake time, then landing time, NULL oldest), the
    latest VIP arrival (likewise) and the outcome flags are all reduced per
    patient in a single aggregation over the union of the three inputs: one
    shuffle on ``patient_id`` with map-side partial aggregation, so a patient
    holding a large share of the events is collapsed before the shuffle rather
    than sent to one task. ``max`` of a struct compares field by field with
    NULL lowest, which is exactly "newest first, NULL landing time oldest".
    It computes what ``latest_intake`` and ``latest_vip`` joined (full outer)
    with ``outcome_flags`` would give, without the joins.
    """
    rules = rules or CampaignRules()
    ist, vst = _intake_struct_type(), _vip_struct_type()
    no_intake = F.lit(None).cast(ist)
    no_vip = F.lit(None).cast(vst)
    no_flag = F.lit(None).cast("boolean")

    i = intake.select(
        "patient_id",
        F.struct(F.col("intake_ts").alias("ts"), F.col("_ingested_at").alias("ing"), *_INTAKE_FIELDS).alias("i"),
        no_vip.alias("v"),
        no_flag.alias("opt"),
        no_flag.alias("sch"),
    )
    v = vip.select(
        "patient_id",
        no_intake.alias("i"),
        F.struct(
            F.col("arrival_ts").alias("ts"), F.col("_ingested_at").alias("ing"), "risk_tier", "vip_reason"
        ).alias("v"),
        no_flag.alias("opt"),
        no_flag.alias("sch"),
    )
    # Only these two types set a flag; the others, most of the table, needn't be grouped.
    f = clean.filter(F.col("event_type").isin(OPT_OUT, SCHEDULED)).select(
        "patient_id",
        no_intake.alias("i"),
        no_vip.alias("v"),
        (F.col("event_type") == OPT_OUT).alias("opt"),
        (F.col("event_type") == SCHEDULED).alias("sch"),
    )
    per_patient = (
        i.unionByName(v)
        .unionByName(f)
        .groupBy("patient_id")
        .agg(
            F.max("i").alias("i"),
            F.max("v").alias("v"),
            F.bool_or("opt").alias("opt"),
            F.bool_or("sch").alias("sch"),
        )
        .filter(F.col("i").isNotNull() | F.col("v").isNotNull())
    )
    has_i = F.col("i").isNotNull()
    has_v = F.col("v").isNotNull()
    tier = resolve_tier(has_i, has_v, F.col("i.ts"), F.col("v.ts"), F.col("i.risk_tier"), F.col("v.risk_tier"))
    base = per_patient.select(
        "patient_id",
        F.greatest(F.col("i.ts"), F.col("v.ts")).alias("snapshot_ts"),
        tier.alias("risk_tier"),
        *[F.col(f"i.{n}").alias(n) for n in _INTAKE_FIELDS if n != "risk_tier"],
        has_v.alias("is_vip_arrival"),
        F.col("v.vip_reason").alias("vip_reason"),
        is_valid_phone(F.col("i.phone_e164")).alias("is_valid_phone"),
        days_since(F.col("i.last_pcp_visit_dt"), as_of, rules).alias("days_since_pcp_visit"),
        F.coalesce(F.col("opt"), F.lit(False)).alias("has_opted_out"),
        F.coalesce(F.col("sch"), F.lit(False)).alias("already_scheduled"),
    )
    eligible = eligibility(
        F.col("consent_sms"), F.col("do_not_contact"), F.col("is_valid_phone"), F.col("has_opted_out"),
        F.col("already_scheduled"), F.col("risk_tier"), rules,
    )
    return base.withColumn("is_eligible", eligible).select(*schemas.names(schemas.PATIENT_UNIVERSE))


def priority_scored(universe: DataFrame, run_ts: dt.datetime, rules: CampaignRules | None = None) -> DataFrame:
    """Score every patient, eligible or not; features are zero-filled, never capped in output."""
    rules = rules or CampaignRules()
    risk = F.coalesce(F.col("risk_score_raw"), F.lit(0.0))
    days = F.coalesce(F.col("days_since_pcp_visit"), F.lit(0).cast("bigint"))
    chronic = F.coalesce(F.col("chronic_condition_count"), F.lit(0).cast("bigint"))
    no_shows = F.coalesce(F.col("no_show_count_12m"), F.lit(0).cast("bigint"))
    return universe.select(
        F.lit(run_ts).cast("timestamp").alias("scored_ts"),
        "patient_id",
        "risk_tier",
        "is_eligible",
        tier_rank("risk_tier", rules).alias("risk_tier_rank"),
        risk.alias("risk_score_raw"),
        days.alias("days_since_pcp_visit"),
        chronic.alias("chronic_condition_count"),
        no_shows.alias("no_show_count_12m"),
        priority_score(risk, days, chronic, no_shows, rules).alias("weighted_priority_score"),
    )


def reconcile_late_outcomes(current: DataFrame, new_raw: DataFrame, late_after_seconds: int = 3 * 86400) -> DataFrame:
    """Fold a new batch of raw deliveries into the clean table, flagging late arrivals.

    ``current`` is a clean table (one row per event id); ``new_raw`` are raw rows.
    The same latest-delivery rule decides the winners, so the result equals
    cleaning all raw rows at once, whatever the split. A row is late when it
    landed more than ``late_after_seconds`` after its event time; late rows are
    kept (a late opt-out must still block outreach).
    """
    merged = current.select(*schemas.names(schemas.OUTREACH_OUTCOMES)).unionByName(normalize_outcomes(new_raw))
    clean = latest_per_key(merged, ["event_id"], latest_delivery_order())
    lag_us = F.unix_micros("_ingested_at") - F.unix_micros("event_ts")
    return clean.select(
        *schemas.names(schemas.OUTREACH_OUTCOMES),
        F.coalesce(lag_us > F.lit(late_after_seconds * 1_000_000), F.lit(False)).alias("is_late"),
    )
