"""Data-quality checks after each layer, their summary, and row quarantine.

Nineteen invariant checks: five on bronze, seven on silver, seven on gold.
Each returns the offending rows (empty means pass). ``dq_summary`` turns them
into one status row per check for alerting, and ``BLOCKING`` names the checks
that stop a run before its outbox.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachplan.config import RESERVED_STATUSES, SENT, SUPPRESSED
from reachplan.functions.columns import E164_PATTERN, trim_ws
from reachplan.operators.checks import duplicate_keys, tag_violations, violating_rows
from reachplan.operators.relational import bounded_broadcast
from reachplan.plans.gold import CALENDAR_KEYS, reserved_counts, running_reserved


def _reserved() -> F.Column:
    return F.col("send_status").isin(*RESERVED_STATUSES)


def _invalid_phone(c: str) -> F.Column:
    return F.col(c).isNull() | ~F.col(c).rlike(E164_PATTERN)


# Bronze ---------------------------------------------------------------------

def dq_intake_duplicates(intake: DataFrame) -> DataFrame:
    """Intake rows repeated on patient, intake time and source system."""
    return duplicate_keys(intake, ["patient_id", "intake_ts", "source_system"])


def dq_intake_missing_keys(intake: DataFrame) -> DataFrame:
    """Intake rows missing the batch id, intake time or patient id."""
    missing = F.col("intake_batch_id").isNull() | F.col("intake_ts").isNull() | F.col("patient_id").isNull()
    return violating_rows(intake, missing, ["intake_batch_id", "intake_ts", "patient_id", "source_system"])


def dq_consent_without_phone(intake: DataFrame) -> DataFrame:
    """Intake rows (all history) granting SMS consent without a valid E.164 phone."""
    return violating_rows(
        intake, (F.col("consent_sms") == F.lit(True)) & _invalid_phone("phone_e164"),
        ["patient_id", "consent_sms", "phone_e164"],
    )


def dq_vip_duplicates(vip: DataFrame) -> DataFrame:
    """VIP arrivals repeated on patient and arrival time."""
    return duplicate_keys(vip, ["patient_id", "arrival_ts"])


def dq_outcome_missing_keys(raw: DataFrame) -> DataFrame:
    """Raw outcome rows missing event id, time, patient or type (a blank type passes)."""
    missing = (
        F.col("event_id").isNull() | F.col("event_ts").isNull()
        | F.col("patient_id").isNull() | F.col("event_type").isNull()
    )
    return violating_rows(raw, missing, ["event_id", "event_ts", "patient_id", "event_type"])


# Silver ---------------------------------------------------------------------

def dq_outcome_not_normalized(clean: DataFrame) -> DataFrame:
    """Clean events with a missing required field or a type not trimmed and upper-cased."""
    t = F.col("event_type")
    bad = (
        F.col("event_id").isNull() | F.col("event_ts").isNull() | F.col("patient_id").isNull()
        | t.isNull() | (t == "") | (t != F.upper(trim_ws(t)))
    )
    return violating_rows(clean, bad, ["event_id", "event_ts", "patient_id", "event_type"])


def dq_outcome_duplicates(clean: DataFrame) -> DataFrame:
    """Clean event ids held by more than one row."""
    return duplicate_keys(clean, ["event_id"], "duplicate_count")


def dq_universe_duplicates(universe: DataFrame) -> DataFrame:
    """Patients holding more than one universe row."""
    return duplicate_keys(universe, ["patient_id"])


def dq_universe_missing_fields(universe: DataFrame) -> DataFrame:
    """Universe rows missing patient, tier, consent, do-not-contact or the phone flag."""
    missing = (
        F.col("patient_id").isNull() | F.col("risk_tier").isNull() | F.col("consent_sms").isNull()
        | F.col("do_not_contact").isNull() | F.col("is_valid_phone").isNull()
    )
    return violating_rows(
        universe, missing,
        ["patient_id", "risk_tier", "consent_sms", "do_not_contact", "phone_e164", "is_valid_phone"],
    )


def dq_eligible_uncontactable(universe: DataFrame) -> DataFrame:
    """Eligible patients whose consent, do-not-contact flag or phone forbids contact."""
    bad = (F.col("is_eligible") == F.lit(True)) & (
        ~F.col("consent_sms").eqNullSafe(True)
        | ~F.col("do_not_contact").eqNullSafe(False)
        | _invalid_phone("phone_e164")
    )
    return violating_rows(
        universe, bad, ["patient_id", "risk_tier", "is_eligible", "consent_sms", "do_not_contact", "phone_e164"]
    )


def dq_score_missing_fields(scored: DataFrame) -> DataFrame:
    """Scored rows missing patient, tier, tier rank or score (NaN is not missing)."""
    missing = (
        F.col("patient_id").isNull() | F.col("risk_tier").isNull()
        | F.col("risk_tier_rank").isNull() | F.col("weighted_priority_score").isNull()
    )
    return violating_rows(
        scored, missing, ["patient_id", "risk_tier", "risk_tier_rank", "weighted_priority_score"]
    )


def dq_eligible_but_blocked(universe: DataFrame) -> DataFrame:
    """Eligible patients who opted out or already booked."""
    bad = (F.col("is_eligible") == F.lit(True)) & (
        (F.col("has_opted_out") == F.lit(True)) | (F.col("already_scheduled") == F.lit(True))
    )
    return violating_rows(universe, bad, ["patient_id", "is_eligible", "has_opted_out", "already_scheduled"])


# Gold -----------------------------------------------------------------------

def dq_dispatch_duplicates(ledger: DataFrame) -> DataFrame:
    """Ledger rows repeated on campaign, week and patient, in any status."""
    return duplicate_keys(ledger, ["campaign_id", "week_num", "patient_id"])


def dq_weekly_cap(ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar weeks whose planned and sent rows exceed the weekly cap."""
    counts = reserved_counts(ledger).withColumnRenamed("reserved", "reserved_or_sent")
    return (
        counts.join(calendar.select(*CALENDAR_KEYS, "weekly_target_count"), CALENDAR_KEYS)
        .filter(F.col("reserved_or_sent") > F.col("weekly_target_count"))
        .select("campaign_id", "week_num", F.col("reserved_or_sent").cast("bigint"), "weekly_target_count")
    )


def dq_cumulative_cap(ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar weeks whose running planned and sent total exceeds the cumulative cap.

    One row per week (the running total over calendar weeks up to it), not one
    per excess ledger row.
    """
    return (
        running_reserved(calendar, ledger)
        .filter(F.col("running_reserved") > F.col("cumulative_target_count"))
        .select(
            "campaign_id", "week_num",
            F.col("running_reserved").alias("cumulative_reserved_count"),
            "cumulative_target_count",
        )
    )


def dq_sent_not_eligible(ledger: DataFrame, scored: DataFrame) -> DataFrame:
    """Sent ledger rows whose patient is not eligible, or missing, in the current scores."""
    eligible = scored.filter(F.col("is_eligible") == F.lit(True)).select("patient_id").distinct()
    return (
        ledger.filter(F.col("send_status") == SENT)
        .join(eligible, ["patient_id"], "left_anti")
        .select("campaign_id", "week_num", "patient_id", "send_status")
    )


def missing_dispatch_keys() -> F.Column:
    return (
        F.col("campaign_id").isNull() | F.col("week_num").isNull()
        | F.col("patient_id").isNull() | F.col("dispatch_id").isNull()
    )


def bad_dispatch_tier() -> F.Column:
    return _reserved() & ~F.coalesce(F.col("risk_tier"), F.lit("")).isin("VIP", "HIGH")


def dq_dispatch_missing_keys(ledger: DataFrame) -> DataFrame:
    """Ledger rows missing campaign, week, patient or dispatch id."""
    return violating_rows(ledger, missing_dispatch_keys(), ["campaign_id", "week_num", "patient_id", "dispatch_id"])


def dq_dispatch_bad_tier(ledger: DataFrame) -> DataFrame:
    """Planned or sent rows whose tier is missing or not exactly VIP or HIGH."""
    return violating_rows(ledger, bad_dispatch_tier(), ["campaign_id", "week_num", "patient_id", "risk_tier", "send_status"])


def dq_missing_backfill(ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Suppressed rows with no reserved row ranked after them while the week has capacity.

    Instead of pairing every suppressed row with every reserved row of its week,
    each week's highest reserved rank is computed once and compared.
    """
    per_week = (
        ledger.filter(_reserved())
        .groupBy(*CALENDAR_KEYS)
        .agg(F.count(F.lit(1)).alias("reserved"), F.max("selected_rank").alias("max_reserved_rank"))
    )
    capacity = (
        calendar.select(*CALENDAR_KEYS, "weekly_target_count")
        .join(per_week, CALENDAR_KEYS, "left")
        .select(
            *CALENDAR_KEYS,
            (F.col("weekly_target_count") - F.coalesce("reserved", F.lit(0))).cast("bigint").alias("remaining_capacity"),
            "max_reserved_rank",
        )
        .filter(F.col("remaining_capacity") > 0)
    )
    suppressed = (
        ledger.filter(F.col("send_status") == SUPPRESSED)
        .select("campaign_id", "week_num", "patient_id", "selected_rank")
        .distinct()
    )
    replaced = F.coalesce(F.col("max_reserved_rank") > F.col("selected_rank"), F.lit(False))
    return (
        suppressed.join(bounded_broadcast(capacity), CALENDAR_KEYS)
        .filter(~replaced)
        .select(
            "campaign_id", "week_num", "patient_id", "selected_rank",
            F.lit(0).cast("bigint").alias("replacement_count"), "remaining_capacity",
        )
    )


# Summary --------------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    layer: str
    name: str
    run: Callable[..., DataFrame]
    inputs: tuple[str, ...]


CHECKS: tuple[Check, ...] = (
    Check("bronze", "dq_intake_duplicates", dq_intake_duplicates, ("intake",)),
    Check("bronze", "dq_intake_missing_keys", dq_intake_missing_keys, ("intake",)),
    Check("bronze", "dq_consent_without_phone", dq_consent_without_phone, ("intake",)),
    Check("bronze", "dq_vip_duplicates", dq_vip_duplicates, ("vip",)),
    Check("bronze", "dq_outcome_missing_keys", dq_outcome_missing_keys, ("raw",)),
    Check("silver", "dq_outcome_not_normalized", dq_outcome_not_normalized, ("clean",)),
    Check("silver", "dq_outcome_duplicates", dq_outcome_duplicates, ("clean",)),
    Check("silver", "dq_universe_duplicates", dq_universe_duplicates, ("universe",)),
    Check("silver", "dq_universe_missing_fields", dq_universe_missing_fields, ("universe",)),
    Check("silver", "dq_eligible_uncontactable", dq_eligible_uncontactable, ("universe",)),
    Check("silver", "dq_score_missing_fields", dq_score_missing_fields, ("scored",)),
    Check("silver", "dq_eligible_but_blocked", dq_eligible_but_blocked, ("universe",)),
    Check("gold", "dq_dispatch_duplicates", dq_dispatch_duplicates, ("ledger",)),
    Check("gold", "dq_weekly_cap", dq_weekly_cap, ("ledger", "calendar")),
    Check("gold", "dq_cumulative_cap", dq_cumulative_cap, ("ledger", "calendar")),
    Check("gold", "dq_sent_not_eligible", dq_sent_not_eligible, ("ledger", "scored")),
    Check("gold", "dq_dispatch_missing_keys", dq_dispatch_missing_keys, ("ledger",)),
    Check("gold", "dq_dispatch_bad_tier", dq_dispatch_bad_tier, ("ledger",)),
    Check("gold", "dq_missing_backfill", dq_missing_backfill, ("ledger", "calendar")),
)

# Checks whose failure means this run's own silver output is wrong; they stop a
# run before the outbox. The others report: bronze faults are expected in raw
# feeds, and gold faults may come from earlier runs' ledger rows.
BLOCKING = frozenset(
    {
        "dq_outcome_not_normalized",
        "dq_outcome_duplicates",
        "dq_universe_duplicates",
        "dq_eligible_uncontactable",
        "dq_eligible_but_blocked",
    }
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def run_checks(inputs: dict[str, DataFrame], layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> dict[str, DataFrame]:
    """Offending rows of every check of the given layers, by check name."""
    return {
        c.name: c.run(*[inputs[i] for i in c.inputs]) for c in CHECKS if c.layer in layers
    }


def dq_summary(spark: SparkSession, inputs: dict[str, DataFrame],
               layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> DataFrame:
    """One row per check: layer, name, violation count and pass flag.

    All counts are computed in one Spark job: each check is reduced to a
    one-row count and the counts are unioned.
    """
    results = run_checks(inputs, layers)
    parts = [
        results[c.name].agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(c.layer).alias("layer"), F.lit(c.name).alias("check_name"), F.col("violations").cast("bigint")
        )
        for c in CHECKS
        if c.name in results
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


# Quarantine -----------------------------------------------------------------

def quarantine_outcome_rows(raw: DataFrame) -> DataFrame:
    """Raw outcome rows tagged with the validation rules they break.

    Valid rows are exactly those the clean event table takes in before it
    deduplicates.
    """
    t = F.col("event_type")
    tagged = tag_violations(
        raw,
        [
            ("MISSING_EVENT_ID", F.col("event_id").isNull()),
            ("MISSING_EVENT_TS", F.col("event_ts").isNull()),
            ("MISSING_PATIENT_ID", F.col("patient_id").isNull()),
            ("MISSING_EVENT_TYPE", t.isNull()),
            ("BLANK_EVENT_TYPE", t.isNotNull() & (trim_ws(t) == "")),
        ],
    )
    return tagged


def quarantine_intake_rows(intake: DataFrame) -> DataFrame:
    """Raw intake rows tagged with the required fields they lack."""
    return tag_violations(
        intake,
        [
            ("MISSING_BATCH_ID", F.col("intake_batch_id").isNull()),
            ("MISSING_INTAKE_TS", F.col("intake_ts").isNull()),
            ("MISSING_PATIENT_ID", F.col("patient_id").isNull()),
        ],
    )


def split_quarantine(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (without the tag columns) and rejected rows (with them)."""
    accepted = tagged.filter(F.col("is_valid")).drop("violations", "is_valid")
    rejected = tagged.filter(~F.col("is_valid"))
    return accepted, rejected
