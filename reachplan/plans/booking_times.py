"""How soon texted patients book, counting those who are still waiting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachplan.config import SCHEDULED, SENT

DAY_US = 86_400_000_000


def booking_cases(clean: DataFrame) -> DataFrame:
    """One case per texted patient and campaign: ``days`` from the first text to the booking, or until now.

    "Now" is the time of the latest event of all. Events without a campaign form
    a campaign of their own.
    """
    texted = F.min(F.when(F.col("event_type") == SENT, F.col("event_ts")))
    keys = ["patient_id", "campaign_id"]
    events = clean.where(F.col("event_type").isin(SENT, SCHEDULED))
    starts = events.groupBy(*keys).agg(texted.alias("start_ts")).where("start_ts is not null")
    bookings = events.where(F.col("event_type") == SCHEDULED).select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("event_ts").alias("booked_ts"))
    same_case = F.col("patient_id").eqNullSafe(F.col("_patient_id")) & F.col("campaign_id").eqNullSafe(F.col("_campaign_id"))
    cases = starts.join(bookings, same_case & (F.col("booked_ts") >= F.col("start_ts")), "left").groupBy(*keys, "start_ts").agg(F.min("booked_ts").alias("booked_ts"))
    now = clean.agg(F.max("event_ts").alias("now"))  # a single row
    length = F.unix_micros(F.coalesce("booked_ts", "now")) - F.unix_micros("start_ts")
    return cases.join(F.broadcast(now)).select(
        *keys, "start_ts", "booked_ts", F.floor(length / F.lit(DAY_US)).cast("long").alias("days")
    )


def time_to_booking(clean: DataFrame) -> DataFrame:
    """Share of texted patients booked by each day after the text, per campaign (Kaplan-Meier estimate).

    Someone texted yesterday can't have booked after a week yet. Such a patient
    counts among those who may still book (``at_risk``) up to the days waited so
    far and in no later day, so recent texts don't pull the share down.
    """
    ended = booking_cases(clean).groupBy("campaign_id", F.col("days").alias("day")).agg(
        F.count("booked_ts").alias("booked"), F.count(F.when(F.col("booked_ts").isNull(), 1)).alias("still_waiting")
    )
    # From here on there is at most one row for each campaign and day.
    spans = ended.groupBy("campaign_id").agg(F.max("day").alias("last"))
    days = spans.select(F.col("campaign_id").alias("_campaign"), F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("_day"))
    table = days.join(ended, F.col("_campaign").eqNullSafe(F.col("campaign_id")) & (F.col("_day") == F.col("day")), "left").select(
        F.col("_campaign").alias("campaign_id"), F.col("_day").alias("day"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("booked", "still_waiting")]
    )
    by_day = Window.partitionBy("campaign_id").orderBy("day")
    onwards = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = table.withColumn("at_risk", F.sum(F.col("booked") + F.col("still_waiting")).over(onwards))
    unbooked = F.product(1 - F.col("booked") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("campaign_id", "day", "at_risk", "booked", "still_waiting", (1 - unbooked).alias("share_booked"))
