"""Gold layer: campaign calendar, capacity, candidate selection, the dispatch
ledger, appointment facts and the outbox.

Capacity is always computed by aggregating the ledger first (one row per
campaign week) and joining that small table to the calendar, never by joining
ledger rows to calendar rows before counting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachplan.config import (
    APPOINTMENT_EVENT_TYPES,
    BLOCKING_STATUSES,
    PLANNED,
    RESERVED_STATUSES,
)
from reachplan.functions.columns import dispatch_id, priority_order
from reachplan.operators.relational import collect_small, guarded_insert, top_k, upsert
from reachplan.sources import schemas

CALENDAR_KEYS = ["campaign_id", "week_num"]
LEDGER_KEYS = ["campaign_id", "week_num", "patient_id"]


def campaign_calendar(spark: SparkSession, campaign_id: str, start: dt.date, weeks: int = 5,
                      weekly_cap: int = 200) -> DataFrame:
    """One row per 7-day week: weekly cap, cumulative cap and cumulative fraction."""
    k = F.col("id")
    return spark.range(1, weeks + 1).select(
        F.lit(campaign_id).alias("campaign_id"),
        k.alias("week_num"),
        F.date_add(F.lit(start), ((k - 1) * 7).cast("int")).alias("week_start_date"),
        F.date_add(F.lit(start), ((k - 1) * 7 + 6).cast("int")).alias("week_end_date"),
        (k.cast("double") / F.lit(float(weeks))).alias("cumulative_target_pct"),
        (k * F.lit(weekly_cap)).cast("bigint").alias("cumulative_target_count"),
        F.lit(weekly_cap).cast("bigint").alias("weekly_target_count"),
    )


def merge_campaign_calendar(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert calendar rows on campaign and week; target-only rows stay."""
    return upsert(target, source, CALENDAR_KEYS)


def reserved_counts(ledger: DataFrame) -> DataFrame:
    """Reserved (planned or sent) ledger rows per campaign week; one small row per week."""
    return (
        ledger.filter(F.col("send_status").isin(*RESERVED_STATUSES))
        .groupBy(*CALENDAR_KEYS)
        .agg(F.count(F.lit(1)).alias("reserved"))
    )


def pacing_limit(calendar: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per calendar week: caps, reservations, remaining capacity and the selection limit.

    The cumulative count covers every week of the campaign, later weeks
    included, as the selection rule does.
    """
    per_week = reserved_counts(ledger)
    per_campaign = per_week.groupBy("campaign_id").agg(F.sum("reserved").alias("cumulative_reserved"))
    out = (
        calendar.join(per_week, CALENDAR_KEYS, "left")
        .join(per_campaign, ["campaign_id"], "left")
        .select(
            "campaign_id",
            "week_num",
            "weekly_target_count",
            "cumulative_target_count",
            F.coalesce("cumulative_reserved", F.lit(0)).cast("bigint").alias("cumulative_reserved"),
            F.coalesce("reserved", F.lit(0)).cast("bigint").alias("week_reserved"),
        )
    )
    weekly = F.greatest(F.col("weekly_target_count") - F.col("week_reserved"), F.lit(0))
    cumulative = F.greatest(F.col("cumulative_target_count") - F.col("cumulative_reserved"), F.lit(0))
    return (
        out.withColumn("weekly_remaining", weekly.cast("bigint"))
        .withColumn("cumulative_remaining", cumulative.cast("bigint"))
        .withColumn("selection_limit", F.least("weekly_remaining", "cumulative_remaining").cast("bigint"))
    )


def selection_limit(calendar: DataFrame, ledger: DataFrame, campaign_id: str, week_num: int) -> int | None:
    """The number of patients the week may still take; None without a calendar row."""
    cal = calendar.filter((F.col("campaign_id") == campaign_id) & (F.col("week_num") == week_num))
    led = ledger.filter(F.col("campaign_id") == campaign_id)
    rows = collect_small(pacing_limit(cal, led).select("selection_limit"), 1)
    return int(rows[0][0]) if rows else None


def selection_pool(scored: DataFrame, ledger: DataFrame, campaign_id: str) -> DataFrame:
    """Eligible patients with no planned, sent or displaced row in the campaign."""
    blocked = ledger.filter(
        (F.col("campaign_id") == campaign_id) & F.col("send_status").isin(*BLOCKING_STATUSES)
    ).select("patient_id")
    return scored.filter(F.col("is_eligible") == F.lit(True)).join(blocked, ["patient_id"], "left_anti")


def stamp_dispatch(ranked: DataFrame, campaign_id: str, week_num: int, run_ts: dt.datetime,
                   rank_col: str = "selected_rank") -> DataFrame:
    """Ledger-shaped rows for selected patients: deterministic id, status PLANNED."""
    camp, week = F.lit(campaign_id), F.lit(week_num).cast("bigint")
    return ranked.select(
        dispatch_id(camp, week, F.col("patient_id")).alias("dispatch_id"),
        camp.alias("campaign_id"),
        week.alias("week_num"),
        F.lit(run_ts).cast("timestamp").alias("dispatch_ts"),
        "patient_id",
        "risk_tier",
        "weighted_priority_score",
        F.col(rank_col).cast("bigint").alias("selected_rank"),
        F.lit(PLANNED).alias("send_status"),
        F.lit(None).cast("string").alias("suppression_reason"),
    )


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.DISPATCH_LEDGER)


def dispatch_candidates(scored: DataFrame, calendar: DataFrame, ledger: DataFrame, campaign_id: str,
                        week_num: int, run_ts: dt.datetime) -> DataFrame:
    """This run's next batch for a campaign week under the weekly and cumulative caps.

    The limit is a single number from a one-row aggregate; the batch is the top
    ``limit`` of the pool in queue order, numbered from 1 on every run.
    """
    limit = selection_limit(calendar, ledger, campaign_id, week_num)
    if not limit:
        return empty_ledger(scored.sparkSession)
    pool = selection_pool(scored, ledger, campaign_id)
    ranked = top_k(pool, priority_order(), limit, rank_col="selected_rank")
    return stamp_dispatch(ranked, campaign_id, week_num, run_ts)


def new_dispatches(ledger: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates whose campaign week and patient have no ledger row in any status, so a rerun adds nothing."""
    return guarded_insert(ledger, candidates, LEDGER_KEYS).select(*schemas.names(schemas.DISPATCH_LEDGER))


def append_new_dispatches(ledger: DataFrame, candidates: DataFrame) -> DataFrame:
    """The new ledger: every old row, plus the new dispatches among the candidates."""
    return ledger.select(*schemas.names(schemas.DISPATCH_LEDGER)).unionByName(new_dispatches(ledger, candidates))


def appointment_events(clean: DataFrame) -> DataFrame:
    """Booking, rescheduling and cancellation events as appointment facts."""
    return clean.filter(F.col("event_type").isin(*APPOINTMENT_EVENT_TYPES)).select(
        F.col("event_id").alias("outcome_id"),
        "campaign_id",
        "patient_id",
        "event_ts",
        "event_type",
        "appointment_id",
        "appointment_dt",
    )


def merge_appointment_outcomes(target: DataFrame, clean: DataFrame) -> DataFrame:
    """Upsert appointment events into the fact table by ``outcome_id``; nothing is deleted."""
    return upsert(target, appointment_events(clean), ["outcome_id"])


def message_payload() -> Column:
    """The request to the sender as JSON, for a ledger row."""
    return F.to_json(
        F.struct(
            F.col("campaign_id"),
            F.col("patient_id"),
            F.lit("sms").alias("channel"),
            F.lit("reminder").alias("message_type"),
        ),
        {"ignoreNullFields": "false"},
    )


def build_outbox(ledger: DataFrame, campaign_id: str, week_num: int) -> DataFrame:
    """Outbound SMS requests for the week's planned rows, keyed by dispatch id.

    The dispatch id is the sender's idempotency key: sending the same outbox
    twice must not text anyone twice, so messages are never sent from inside
    a Spark task (a retried task would resend).
    """
    planned = ledger.filter(
        (F.col("campaign_id") == campaign_id)
        & (F.col("week_num") == week_num)
        & (F.col("send_status") == PLANNED)
    )
    return (
        planned.select("dispatch_id", "campaign_id", "week_num", "patient_id", message_payload().alias("payload"))
        .dropDuplicates(["dispatch_id", "patient_id"])
    )


def running_reserved(calendar: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per calendar week: reserved rows of the campaign in that week and all earlier calendar weeks."""
    per_week = reserved_counts(ledger)
    w = Window.partitionBy("campaign_id").orderBy("week_num").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.select(*CALENDAR_KEYS, "weekly_target_count", "cumulative_target_count")
        .join(per_week, CALENDAR_KEYS, "left")
        .withColumn("reserved", F.coalesce("reserved", F.lit(0)).cast("bigint"))
        .withColumn("running_reserved", F.sum("reserved").over(w).cast("bigint"))
    )
