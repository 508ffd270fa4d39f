"""Booking propensity: each eligible patient's chance of booking after an SMS.

Past sends are labelled by whether the same patient booked (a SCHEDULED
event) within a horizon after the send. A logistic regression
(Spark MLlib, trained with distributed gradient aggregation) learns the
booking chance from the same features the fixed priority score uses, so the
team can audit or reweight that score.

Labelling avoids pairing every send with every booking of a patient: bookings
are reduced to the first and last booking time per patient and day, and each
send looks up only the days its horizon covers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.config import SCHEDULED, SENT, CampaignRules
from reachplan.functions.columns import resolve_tier
from reachplan.operators.running import running
from reachplan.session import checkpoint_root

FEATURES = ["risk_score", "recency_days", "chronic", "no_shows", "is_vip", "is_high"]


@dataclass
class PropensityResult:
    scores: DataFrame
    holdout_log_loss: float
    baseline_log_loss: float
    holdout_rows: float


def label_sends(clean: DataFrame, horizon_days: int = 14) -> DataFrame:
    """One row per send event with ``booked``: a booking in (send time, send time + horizon]."""
    sends = clean.filter(F.col("event_type") == SENT).select(
        "event_id", "patient_id", F.col("event_ts").alias("sent_ts"), F.to_date("event_ts").alias("sent_day")
    )
    bookings = (
        clean.filter(F.col("event_type") == SCHEDULED)
        .groupBy("patient_id", F.to_date("event_ts").alias("day"))
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    )
    horizon = F.expr(f"INTERVAL {horizon_days} DAYS")
    probes = sends.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(horizon_days)))).withColumn(
        "day", F.date_add("sent_day", F.col("offset"))
    )
    hit = probes.join(bookings, ["patient_id", "day"]).select(
        "event_id",
        ((F.col("last_ts") > F.col("sent_ts")) & (F.col("first_ts") <= F.col("sent_ts") + horizon)).alias("hit"),
    )
    booked = hit.groupBy("event_id").agg(F.bool_or("hit").alias("booked"))
    return sends.join(booked, ["event_id"], "left").select(
        "event_id", "patient_id", "sent_ts", F.coalesce("booked", F.lit(False)).alias("booked")
    )


def _features(risk: F.Column, days: F.Column, chronic: F.Column, no_shows: F.Column, tier: F.Column) -> list[F.Column]:
    """The priority score's terms and the tier, as ``FEATURES``; missing values are 0."""
    rules = CampaignRules()
    filled = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    return [
        F.nanvl(filled(risk), F.lit(0.0)).alias("risk_score"),
        F.least(filled(days), F.lit(float(rules.cap_days))).alias("recency_days"),
        F.least(filled(chronic), F.lit(float(rules.cap_chronic))).alias("chronic"),
        F.least(filled(no_shows), F.lit(float(rules.cap_no_shows))).alias("no_shows"),
        *[F.coalesce(tier == name, F.lit(False)).cast("double").alias(f"is_{name.lower()}") for name in rules.eligible_tiers],
    ]


def patient_features(scored: DataFrame) -> DataFrame:
    """Features of today, for scoring."""
    terms = [F.col(c) for c in ("risk_score_raw", "days_since_pcp_visit", "chronic_condition_count", "no_show_count_12m", "risk_tier")]
    return scored.select("patient_id", "risk_tier", "is_eligible", "weighted_priority_score", *_features(*terms))


def send_features(labelled: DataFrame, intake: DataFrame, vip: DataFrame) -> DataFrame:
    """Labelled sends with the features known when each text left, for training.

    Records and arrivals that came later would tell the model what happened after
    the text. Sends before a patient's first record are left out.
    """
    record = F.struct("last_pcp_visit_dt", "risk_score_raw", "chronic_condition_count", "no_show_count_12m", "risk_tier")
    known = intake.select("patient_id", F.col("intake_ts").alias("ts"), F.lit(0).alias("kind"), F.struct(F.col("intake_ts").alias("ts"), "_ingested_at", record.alias("r")).alias("seen"))
    arrivals = vip.select("patient_id", F.col("arrival_ts").alias("ts"), F.lit(0).alias("kind"), F.col("arrival_ts").alias("arrived"))
    sends = labelled.select("patient_id", F.col("sent_ts").alias("ts"), F.lit(1).alias("kind"), "event_id", "booked")
    timeline = known.unionByName(arrivals, allowMissingColumns=True).unionByName(sends, allowMissingColumns=True)
    latest = {"record": ("max", F.col("seen")), "vip_ts": ("max", F.col("arrived"))}
    rows = running(timeline, ["patient_id"], ["ts", "kind"], latest).where("kind = 1 and record is not null")
    at, r = F.col("record.ts"), F.col("record.r")
    rules = CampaignRules()
    visit = F.coalesce(r["last_pcp_visit_dt"], F.lit(rules.missing_visit_date))
    arrived = F.col("vip_ts").isNotNull()
    tier = resolve_tier(F.lit(True), arrived, at, F.col("vip_ts"), r["risk_tier"], F.lit(None).cast("string"))
    features = _features(r["risk_score_raw"], F.datediff(F.to_date("ts"), visit), r["chronic_condition_count"], r["no_show_count_12m"], tier)
    return rows.select("event_id", "patient_id", F.col("booked").cast("double").alias("label"), *features)


def _holdout(col: str, share: float) -> F.Column:
    return (F.abs(F.xxhash64(F.col(col))) % 1000) < int(share * 1000)


def _log_loss(df: DataFrame, p_col: str) -> tuple[float, float]:
    p = F.least(F.greatest(F.col(p_col), F.lit(1e-6)), F.lit(1 - 1e-6))
    row = df.agg(
        F.sum(-F.log(F.when(F.col("label") == 1, p).otherwise(1 - p))).alias("loss"),
        F.count("*").alias("n"),
    ).collect()[0]
    n = float(row["n"] or 0.0)
    return (float(row["loss"]) / n if n else float("nan")), n


def booking_propensity(clean: DataFrame, scored: DataFrame, intake: DataFrame, vip: DataFrame, horizon_days: int = 14,
                       holdout_share: float = 0.2) -> PropensityResult:
    """Fit on past sends of most patients, measure on held-out patients, score every eligible patient.

    A past send is described by what was known when it left, and a patient to be
    scored by what is known today.
    """
    checkpoint_root(scored.sparkSession)
    # Sends are labelled once; the history, the training and the evaluation read them.
    labelled = label_sends(clean, horizon_days).checkpoint()
    # A send without a booking says nothing until its horizon has passed.
    end = clean.agg(F.max("event_ts")).first()[0]
    known = F.col("sent_ts") <= F.lit(end) - F.expr(f"INTERVAL {horizon_days} DAYS")
    history = labelled.groupBy("patient_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_sends"), F.count(F.when(F.col("booked"), 1)).cast("double").alias("n_booked")
    )
    patients = patient_features(scored).join(history, ["patient_id"], "left")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    data = assembler.transform(send_features(labelled.filter(known), intake, vip)).checkpoint()
    train = data.filter(~_holdout("patient_id", holdout_share))
    test = data.filter(_holdout("patient_id", holdout_share))
    model = LogisticRegression(maxIter=30, regParam=1e-3, standardization=True).fit(train)
    scored_test = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    loss, n = _log_loss(scored_test, "p")
    base_rate = train.agg(F.avg("label")).first()[0] or 0.0
    base_loss, _ = _log_loss(test.withColumn("p", F.lit(float(base_rate))), "p")
    eligible = assembler.transform(patients.filter(F.col("is_eligible") == F.lit(True)))
    out = (
        model.transform(eligible)
        .withColumn("booking_propensity", vector_to_array("probability")[1])
        .select(
            "patient_id",
            "risk_tier",
            "weighted_priority_score",
            "booking_propensity",
            F.coalesce("n_sends", F.lit(0.0)).cast("bigint").alias("past_sends"),
            F.coalesce("n_booked", F.lit(0.0)).cast("bigint").alias("past_bookings"),
        )
    )
    return PropensityResult(out, loss, base_loss, n)
