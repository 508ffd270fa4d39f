"""Reporting jobs: the eligibility funnel, the ranked queue, outreach and
deliverability reports, capacity views, masked reporting copies and
approximate dashboard metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachplan.config import (
    CANCELLED,
    OPT_OUT,
    PLANNED,
    RESCHEDULED,
    SCHEDULED,
    SENT,
)
from reachplan.functions.columns import priority_order, utc_date
from reachplan.operators.relational import bounded_broadcast, global_rank
from reachplan.plans.gold import CALENDAR_KEYS, pacing_limit, reserved_counts


def _reserved() -> F.Column:
    return F.col("send_status").isin(PLANNED, SENT)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def eligibility_funnel(universe: DataFrame) -> DataFrame:
    """One row: total patients, eligible ones, and counts failing each reason (reasons overlap)."""
    return universe.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_patients"),
        _count_if(F.col("is_eligible") == F.lit(True)).alias("eligible_patients"),
        _count_if(F.col("consent_sms") == F.lit(False)).alias("ineligible_no_consent"),
        _count_if(F.col("do_not_contact") == F.lit(True)).alias("ineligible_dnc"),
        _count_if(F.col("is_valid_phone") == F.lit(False)).alias("ineligible_bad_phone"),
        _count_if(F.col("has_opted_out") == F.lit(True)).alias("ineligible_opted_out"),
        _count_if(F.col("already_scheduled") == F.lit(True)).alias("ineligible_already_scheduled"),
    )


def ranked_queue(scored: DataFrame) -> DataFrame:
    """Every eligible patient with a gap-free global rank (unrounded score), no cap.

    The rank is computed with range partitioning and per-partition offsets, so
    the whole queue never passes through a single task.
    """
    eligible = scored.filter(F.col("is_eligible") == F.lit(True)).select(
        "patient_id", "risk_tier", "risk_tier_rank", "weighted_priority_score"
    )
    return global_rank(eligible, priority_order(), rank_col="selected_rank")


def ranked_queue_report(scored: DataFrame) -> DataFrame:
    """The full outreach queue, with the score shown to two decimals (half away from zero)."""
    return ranked_queue(scored).select(
        "patient_id",
        "risk_tier",
        F.round("weighted_priority_score", 2).alias("weighted_priority_score"),
        "selected_rank",
    )


def union_patient_feeds(intake: DataFrame, vip: DataFrame) -> DataFrame:
    """Intake rows and VIP arrivals stacked into one attribute feed, without deduplication."""
    i = intake.select(
        F.lit("INTAKE").alias("feed"),
        "patient_id",
        F.col("intake_ts").alias("snapshot_ts"),
        "risk_tier",
        "risk_score_raw",
        "consent_sms",
        "do_not_contact",
        "phone_e164",
        "last_pcp_visit_dt",
        "chronic_condition_count",
        "no_show_count_12m",
        F.lit(None).cast("string").alias("vip_reason"),
    )
    v = vip.select(
        F.lit("VIP").alias("feed"),
        "patient_id",
        F.col("arrival_ts").alias("snapshot_ts"),
        "risk_tier",
        "vip_reason",
    )
    return i.unionByName(v, allowMissingColumns=True).select(*i.columns)


def _outreach_counts() -> list:
    t = F.col("event_type")
    return [
        _count_if(t == SENT).alias("sends"),
        _count_if(t == OPT_OUT).alias("opt_outs"),
        _count_if(t == SCHEDULED).alias("scheduled"),
        _count_if(t == RESCHEDULED).alias("rescheduled"),
        _count_if(t == CANCELLED).alias("cancelled"),
        F.count_distinct("patient_id").cast("bigint").alias("distinct_patients"),
    ]


def _booking_rate() -> F.Column:
    return F.when(F.col("sends") == 0, F.lit(None).cast("double")).otherwise(
        F.col("scheduled").cast("double") / F.col("sends").cast("double")
    )


def outreach_report_daily(clean: DataFrame) -> DataFrame:
    """Per campaign and UTC event day: sends, opt-outs, appointment events, patients, booking rate."""
    return (
        clean.groupBy("campaign_id", utc_date("event_ts").alias("event_date"))
        .agg(*_outreach_counts())
        .withColumn("booking_rate", _booking_rate())
    )


def outreach_report_weekly(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar week: the daily measures over events dated within the week.

    Events are first reduced to one row per campaign, day and patient with
    per-type counts (map-side aggregation); those rows are joined to the
    calendar's weeks on campaign and a date range. Distinct patients over the
    week come from the per-day patient rows.
    """
    t = F.col("event_type")
    daily = clean.groupBy("campaign_id", utc_date("event_ts").alias("event_date"), "patient_id").agg(
        _count_if(t == SENT).alias("sends"),
        _count_if(t == OPT_OUT).alias("opt_outs"),
        _count_if(t == SCHEDULED).alias("scheduled"),
        _count_if(t == RESCHEDULED).alias("rescheduled"),
        _count_if(t == CANCELLED).alias("cancelled"),
    )
    weeks = bounded_broadcast(calendar.select("campaign_id", "week_num", "week_start_date", "week_end_date"))
    in_week = daily.join(
        weeks,
        (daily.campaign_id == weeks.campaign_id)
        & (daily.event_date >= weeks.week_start_date)
        & (daily.event_date <= weeks.week_end_date),
    ).select(weeks.campaign_id, "week_num", "patient_id", "sends", "opt_outs", "scheduled", "rescheduled", "cancelled")
    per_week = in_week.groupBy("campaign_id", "week_num").agg(
        F.sum("sends").cast("bigint").alias("sends"),
        F.sum("opt_outs").cast("bigint").alias("opt_outs"),
        F.sum("scheduled").cast("bigint").alias("scheduled"),
        F.sum("rescheduled").cast("bigint").alias("rescheduled"),
        F.sum("cancelled").cast("bigint").alias("cancelled"),
        F.count_distinct("patient_id").cast("bigint").alias("distinct_patients"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        weeks.join(per_week, CALENDAR_KEYS, "left")
        .select(
            "campaign_id", "week_num", "week_start_date",
            *[F.coalesce(c, zero).alias(c) for c in
              ("sends", "opt_outs", "scheduled", "rescheduled", "cancelled", "distinct_patients")],
        )
        .withColumn("booking_rate", _booking_rate())
    )


def deliverability_report(clean: DataFrame) -> DataFrame:
    """Event counts and within-campaign shares by type and vendor status code."""
    counts = clean.groupBy("campaign_id", "event_type", "vendor_status_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("event_count")
    )
    # The window runs over the small grouped table, one partition per campaign.
    total = F.sum("event_count").over(Window.partitionBy("campaign_id"))
    return counts.withColumn("share_of_campaign", F.col("event_count").cast("double") / total.cast("double"))


def campaign_week_scorecard(calendar: DataFrame, ledger: DataFrame, clean: DataFrame) -> DataFrame:
    """Caps and ledger reservations per calendar week beside observed sends, bookings and opt-outs."""
    led = ledger.groupBy(*CALENDAR_KEYS).agg(
        _count_if(_reserved()).alias("reserved"),
        _count_if(F.col("send_status") == SENT).alias("ledger_sent"),
    )
    t = F.col("event_type")
    daily = clean.groupBy("campaign_id", utc_date("event_ts").alias("event_date"), "patient_id").agg(
        _count_if(t == SENT).alias("sends"),
        _count_if(t == SCHEDULED).alias("bookings"),
        _count_if(t == OPT_OUT).alias("opt_outs"),
    )
    weeks = calendar.select("campaign_id", "week_num", "week_start_date", "week_end_date", "weekly_target_count")
    week_ranges = bounded_broadcast(weeks.select("campaign_id", "week_num", "week_start_date", "week_end_date"))
    obs = (
        daily.join(
            week_ranges,
            (daily.campaign_id == week_ranges.campaign_id)
            & (daily.event_date >= week_ranges.week_start_date)
            & (daily.event_date <= week_ranges.week_end_date),
        )
        .groupBy(week_ranges.campaign_id, "week_num")
        .agg(
            F.sum("sends").cast("bigint").alias("sends"),
            F.sum("bookings").cast("bigint").alias("bookings"),
            F.sum("opt_outs").cast("bigint").alias("opt_outs"),
            F.count_distinct(F.when(F.col("sends") > 0, F.col("patient_id"))).cast("bigint").alias("patients_reached"),
        )
    )
    zero = F.lit(0).cast("bigint")
    out = weeks.join(led, CALENDAR_KEYS, "left").join(obs, CALENDAR_KEYS, "left")
    return out.select(
        "campaign_id",
        "week_num",
        "weekly_target_count",
        *[F.coalesce(c, zero).alias(c) for c in
          ("reserved", "ledger_sent", "sends", "bookings", "opt_outs", "patients_reached")],
    ).withColumn(
        "cap_used",
        F.when(F.col("weekly_target_count") == 0, F.lit(None).cast("double")).otherwise(
            F.col("reserved").cast("double") / F.col("weekly_target_count").cast("double")
        ),
    )


def capacity_status(calendar: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each calendar week with planned and sent counts, remaining capacity and the binding cap."""
    status = ledger.groupBy(*CALENDAR_KEYS).agg(
        _count_if(F.col("send_status") == PLANNED).alias("planned_sends"),
        _count_if(F.col("send_status") == SENT).alias("sent_count"),
    )
    pace = pacing_limit(calendar, ledger).select(
        *CALENDAR_KEYS, "selection_limit", "weekly_remaining", "cumulative_remaining"
    )
    zero = F.lit(0).cast("bigint")
    return (
        calendar.join(status, CALENDAR_KEYS, "left")
        .join(pace, CALENDAR_KEYS, "left")
        .select(
            *calendar.columns,
            F.coalesce("planned_sends", zero).alias("planned_sends"),
            F.coalesce("sent_count", zero).alias("sent_count"),
            F.col("selection_limit").alias("remaining_capacity"),
            F.when(F.col("weekly_remaining") <= F.col("cumulative_remaining"), F.lit("WEEKLY"))
            .otherwise(F.lit("CUMULATIVE"))
            .alias("capacity_rule"),
        )
    )


def dispatch_audit(ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Ledger rows with running capacity used, capacity left, a backfill flag and selection basis.

    Running usage is computed on the small per-week counts (all ledger weeks,
    not only calendar weeks) and joined back to the rows.
    """
    per_week = reserved_counts(ledger)
    w = Window.partitionBy("campaign_id").orderBy("week_num").rowsBetween(Window.unboundedPreceding, 0)
    weeks_seen = ledger.select(*CALENDAR_KEYS).distinct().join(per_week, CALENDAR_KEYS, "left")
    running = weeks_seen.withColumn(
        "cumulative_capacity_used", F.sum(F.coalesce("reserved", F.lit(0))).over(w).cast("bigint")
    ).drop("reserved")
    cal = calendar.select(*CALENDAR_KEYS, "cumulative_target_count", "weekly_target_count")
    # Both right sides hold one row per campaign week; shuffling the ledger on
    # those few keys would put each week's rows in one task.
    out = ledger.join(bounded_broadcast(running), CALENDAR_KEYS, "left").join(
        bounded_broadcast(cal), CALENDAR_KEYS, "left"
    )
    backfill = F.coalesce(
        _reserved() & (F.col("selected_rank") > F.col("weekly_target_count")), F.lit(False)
    )
    score = F.col("weighted_priority_score")
    score_text = F.when(F.isnan(score), F.lit("NaN")).otherwise(score.cast("string"))
    basis = F.concat(
        F.lit("tier="), F.coalesce(F.col("risk_tier"), F.lit("NULL")),
        F.lit("; score="), F.coalesce(score_text, F.lit("NULL")),
    )
    return out.select(
        "dispatch_id",
        "campaign_id",
        "week_num",
        "patient_id",
        "send_status",
        "selected_rank",
        F.coalesce("cumulative_capacity_used", F.lit(0).cast("bigint")).alias("cumulative_capacity_used"),
        (F.col("cumulative_target_count") - F.coalesce("cumulative_capacity_used", F.lit(0))).cast("bigint")
        .alias("remaining_capacity_after_selection"),
        backfill.alias("is_backfill_candidate"),
        basis.alias("selection_basis"),
    )


def mask_phi(universe: DataFrame, salt: str) -> DataFrame:
    """Reporting copy: salted pseudonymous key, phone masked to its last four characters, no free text."""
    phone = F.col("phone_e164")
    n = F.char_length(phone)
    masked = F.when(phone.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.repeat(F.lit("*"), F.greatest(n - 4, F.lit(0))), F.substring(phone, -4, 4))
    )
    masked = F.when(n < 4, phone).otherwise(masked)
    return universe.select(
        F.concat(F.lit("pk-"), F.sha2(F.concat(F.lit(salt), F.lit(":"), F.col("patient_id")), 256)).alias("patient_key"),
        "risk_tier",
        "is_vip_arrival",
        masked.alias("phone_masked"),
        "is_valid_phone",
        "days_since_pcp_visit",
        "has_opted_out",
        "already_scheduled",
        "is_eligible",
    )


def approx_patients_reached(clean: DataFrame) -> DataFrame:
    """Approximate distinct patients sent a message per campaign and day (a sketch of 4,096 registers, about 2% off)."""
    return (
        clean.filter(F.col("event_type") == SENT)
        .groupBy("campaign_id", utc_date("event_ts").alias("event_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", 12)).cast("double").alias("approx_patients"))
    )


def score_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of eligible patients' scores per tier; NaN scores left out."""
    s = F.col("weighted_priority_score")
    eligible = scored.filter((F.col("is_eligible") == F.lit(True)) & s.isNotNull() & ~F.isnan(s))
    q = F.percentile_approx(s, [0.5, 0.9, 0.99], accuracy)
    return eligible.groupBy("risk_tier").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")).select(
        "risk_tier", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def suppression_audit(ledger: DataFrame) -> DataFrame:
    """Per campaign week: how many reservations were lost at send time and how many were refilled.

    ``suppressed_rows``, ``failed_rows`` and ``displaced_rows`` count ledger rows
    by status; ``reserved_rows`` counts planned and sent rows; ``backfilled_rows``
    counts reserved rows that a later run than the week's first added after the
    first suppressed rank, i.e. the rows that can have replaced a suppression. One row per campaign week present
    in the ledger; computed from one aggregation plus a join of two per-week tables.
    """
    status = F.col("send_status")
    per_week = ledger.groupBy(*CALENDAR_KEYS).agg(
        _count_if(status == "SUPPRESSED").alias("suppressed_rows"),
        _count_if(status == "FAILED").alias("failed_rows"),
        _count_if(status == "DISPLACED").alias("displaced_rows"),
        _count_if(_reserved()).alias("reserved_rows"),
        F.min(F.when(status == "SUPPRESSED", F.col("selected_rank"))).alias("_first_suppressed"),
        F.min("dispatch_ts").alias("_first_run"),
    )
    first = bounded_broadcast(per_week.select(*CALENDAR_KEYS, "_first_suppressed", "_first_run"))
    refilled = (
        ledger.filter(_reserved())
        .join(first, CALENDAR_KEYS)
        .groupBy(*CALENDAR_KEYS)
        .agg(_count_if(
            (F.col("selected_rank") > F.col("_first_suppressed")) & (F.col("dispatch_ts") > F.col("_first_run"))
        ).alias("backfilled_rows"))
    )
    return per_week.join(refilled, CALENDAR_KEYS, "left").select(
        *CALENDAR_KEYS,
        "reserved_rows",
        "suppressed_rows",
        "failed_rows",
        "displaced_rows",
        F.coalesce("backfilled_rows", F.lit(0).cast("bigint")).alias("backfilled_rows"),
    )


def patient_contact_history(clean: DataFrame, as_of) -> DataFrame:
    """Per patient with clean events up to the day ``as_of``: message counts, first and last send, latest outcome.

    Feeds a contact-frequency guard ("no second text within N days") and the
    call centre's view of each patient. One aggregation per patient with
    map-side partial aggregation, so a patient holding a large share of the
    events is reduced before the shuffle.
    """
    t = F.col("event_type")
    sent_ts = F.when(t == SENT, F.col("event_ts"))
    return clean.filter(F.to_date("event_ts") <= F.lit(as_of)).groupBy("patient_id").agg(
        _count_if(t == SENT).alias("sends"),
        _count_if(t == "DELIVERED").alias("delivered"),
        _count_if(t.isin("FAILED", "UNDELIVERABLE")).alias("failed"),
        _count_if(t == "REPLIED").alias("replies"),
        _count_if(t == "CLICKED").alias("clicks"),
        F.min(sent_ts).alias("first_sent_ts"),
        F.max(sent_ts).alias("last_sent_ts"),
        F.max(F.struct("event_ts", "event_id", "event_type")).alias("_last"),
    ).select(
        "patient_id", "sends", "delivered", "failed", "replies", "clicks", "first_sent_ts", "last_sent_ts",
        F.col("_last.event_type").alias("last_event_type"),
        F.col("_last.event_ts").alias("last_event_ts"),
        F.datediff(F.lit(as_of), F.to_date("last_sent_ts")).cast("bigint").alias("days_since_last_send"),
    )
