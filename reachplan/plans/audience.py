"""Audiences over any range of days, from small daily summaries instead of events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachplan.config import OPT_OUT, SCHEDULED, SENT
from reachplan.functions.columns import utc_date

#: Summaries keep 2^15 patients exactly and sample larger sets, for a standard error of 0.6% of those reached.
SUMMARY_SIZE = 15
KINDS = {SENT: "sent", SCHEDULED: "booked", OPT_OUT: "opted_out"}


def daily_audience(clean: DataFrame) -> DataFrame:
    """One theta sketch of patients per campaign, UTC day and kind of event (text, booking, opt-out)."""
    return clean.where(F.col("event_type").isin(*KINDS)).groupBy("campaign_id", utc_date("event_ts").alias("day"), "event_type").agg(
        F.theta_sketch_agg("patient_id", F.lit(SUMMARY_SIZE)).alias("patients")
    )


def _size(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch).cast("double")


def audience_overlap(daily: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Patients reached, reached and booked, and reached without an opt-out, for each row of ``ranges``.

    ``ranges`` has ``keys``, among them ``campaign_id``, and the days ``first_day``
    to ``last_day``. Only the daily summaries are read. The order of a patient's
    events within the days doesn't matter.
    """
    of = lambda kind: F.theta_union_agg(F.when(F.col("event_type") == kind, F.col("patients")), F.lit(SUMMARY_SIZE)).alias(KINDS[kind])
    within = daily.withColumnRenamed("campaign_id", "_campaign")
    wanted = (F.col("campaign_id") == F.col("_campaign")) & F.col("day").between(F.col("first_day"), F.col("last_day"))
    merged = ranges.join(within, wanted, "left").groupBy(*keys).agg(*[of(kind) for kind in KINDS])
    reached = _size(F.col("sent"))
    zero = F.lit(0.0)
    return merged.select(
        *keys,
        F.coalesce(reached, zero).alias("reached"),
        F.coalesce(_size(F.theta_intersection("sent", "booked")), zero).alias("reached_and_booked"),
        F.coalesce(_size(F.theta_difference("sent", "opted_out")), reached, zero).alias("reached_not_opted_out"),
    )


def campaign_to_date(calendar: DataFrame) -> DataFrame:
    """Day ranges from a campaign's first day to the end of each of its weeks."""
    starts = calendar.groupBy("campaign_id").agg(F.min("week_start_date").alias("first_day"))
    return calendar.join(starts, "campaign_id").select("campaign_id", "week_num", "first_day", F.col("week_end_date").alias("last_day"))
