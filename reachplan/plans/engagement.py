"""What texted patients do afterwards, events that nearly missed their patient, and the calls that texts will bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachplan.config import CANCELLED, OPT_OUT, RESERVED_STATUSES, SCHEDULED, SENT
from reachplan.functions.columns import trim_ws, utc_date

ENGAGED = ("REPLIED", "CLICKED")


def engagement_funnel(clean: DataFrame) -> DataFrame:
    """Patients first texted on each day, and how many of them were reached, answered, booked and opted out since.

    A patient counts once per campaign, on the day of the first text, so days add
    up to weeks. Events without a campaign form one of their own. A patient has
    done something since the text if the last such event isn't before it, which
    takes one pass and no join.
    """
    last = lambda *kinds: F.max(F.when(F.col("event_type").isin(*kinds), F.col("event_ts")))
    cases = clean.groupBy("patient_id", "campaign_id").agg(
        F.min(F.when(F.col("event_type") == SENT, F.col("event_ts"))).alias("start"),
        last("DELIVERED").alias("delivered"), last(*ENGAGED).alias("engaged"), last(SCHEDULED).alias("booked"),
        last(CANCELLED).alias("cancelled"), last(OPT_OUT).alias("opted_out"),
    ).where("start is not null")
    since = lambda c: F.col(c) >= F.col("start")
    kept = since("booked") & ~F.coalesce(F.col("cancelled") >= F.col("booked"), F.lit(False))
    counts = cases.groupBy("campaign_id", utc_date("start").alias("first_text_date")).agg(
        F.count("*").alias("texted"), *[F.count_if(since(c)).alias(c) for c in ("delivered", "engaged", "booked")],
        F.count_if(kept).alias("still_booked"), F.count_if(since("opted_out")).alias("opted_out"),
    )
    return counts.withColumns({"engagement_rate": F.col("engaged") / F.col("texted"), "booking_rate": F.col("booked") / F.col("texted")})


def recover_unmatched_events(clean: DataFrame, universe: DataFrame) -> DataFrame:
    """Events of unknown patients, with the one patient whose id differs only in case or padding.

    ``changes_eligibility`` marks opt-outs and bookings of patients who may still
    be texted because the event missed them.
    """
    plain = F.upper(trim_ws("patient_id"))
    known = universe.select("patient_id", "is_eligible")
    owners = known.groupBy(plain.alias("_plain")).agg(F.count("*").alias("_n"), F.first("patient_id").alias("likely_patient_id"), F.first("is_eligible").alias("_eligible"))
    lost = clean.join(known.select("patient_id"), "patient_id", "left_anti").withColumn("_plain", plain)
    matters = F.col("_eligible") & F.col("event_type").isin(OPT_OUT, SCHEDULED)
    return lost.join(owners.where("_n = 1"), "_plain", "left").select(
        "event_id", "event_ts", "patient_id", "campaign_id", "event_type", "likely_patient_id", F.coalesce(matters, F.lit(False)).alias("changes_eligibility")
    )


def call_center_load(ledger: DataFrame, planned: DataFrame, curve: DataFrame, calendar: DataFrame, campaign_id: str, days_after: int = 28) -> DataFrame:
    """Texts leaving and bookings expected on each day of a campaign.

    Texts are the ledger's planned and sent rows, and those of a further plan.
    Each leaves on its week's first day, and brings bookings day by day as the
    campaign's booking ``curve`` (``time_to_booking``) rises. All tables joined
    here have one row for each week or day.
    """
    own = F.col("campaign_id") == campaign_id
    texts = ledger.where(own & F.col("send_status").isin(*RESERVED_STATUSES)).select("week_num").union(planned.where(own).select("week_num"))
    weeks = calendar.where(own).select("week_num", F.col("week_start_date").alias("leaves"))
    leaving = weeks.join(texts.groupBy("week_num").agg(F.count("*").alias("texts")), "week_num", "left").na.fill(0).select("leaves", "texts")
    share = F.col("share_booked")
    rise = share - F.lag(share, 1, 0.0).over(Window.partitionBy("campaign_id").orderBy("day"))
    bookings = leaving.crossJoin(F.broadcast(curve.where(own).select("day", rise.alias("rise")))).select(
        F.date_add("leaves", F.col("day").cast("int")).alias("load_date"), F.lit(0).cast("long").alias("texts"), (F.col("texts") * F.col("rise")).alias("bookings")
    )
    span = F.sequence(F.min("leaves"), F.date_add(F.max("leaves"), days_after))
    days = weeks.agg(F.explode(span).alias("load_date")) if weeks.take(1) else weeks.select(F.col("leaves").alias("load_date"))
    events = bookings.unionByName(leaving.select(F.col("leaves").alias("load_date"), "texts", F.lit(0.0).alias("bookings")))
    summed = events.groupBy("load_date").agg(F.sum("texts").alias("texts"), F.sum("bookings").alias("expected_bookings"))
    return days.join(summed, "load_date", "left").na.fill(0)
