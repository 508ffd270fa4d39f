"""Questions about a moment in the past: what a patient's record said, and which text came before a response.

Records, sends and responses of a patient are laid on one timeline and read in
order. That takes no range join, so its cost grows with the rows and not with
their pairs. Timelines are read in ranges, so a patient with a large share of all
events (a shared test handset) is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachplan.config import OPT_OUT, SCHEDULED, SENT
from reachplan.operators.relational import latest_per_key
from reachplan.operators.running import running

RESPONSE_TYPES = ("REPLIED", "CLICKED", SCHEDULED, OPT_OUT)

_RECORD = ["risk_tier", "consent_sms", "do_not_contact", "phone_e164"]


def record_versions(intake: DataFrame) -> DataFrame:
    """One row per patient and intake time: the last landed, of equals the one that allows least.

    A do-not-contact flag counts most, then a refused consent. The tier is upper-cased.
    """
    order = [
        F.col("_ingested_at").desc_nulls_last(),
        F.coalesce(F.col("do_not_contact").cast("int"), F.lit(0.5)).desc(),
        F.coalesce(F.col("consent_sms").cast("int"), F.lit(0.5)).asc(),
        F.col("risk_tier").desc_nulls_last(),
        F.col("phone_e164").desc_nulls_last(),
    ]
    rows = intake.select("patient_id", "intake_ts", "_ingested_at", F.upper("risk_tier").alias("risk_tier"), *_RECORD[1:])
    return latest_per_key(rows, ["patient_id", "intake_ts"], order).drop("_ingested_at")


def patient_record_history(intake: DataFrame) -> DataFrame:
    """Periods in which a patient's tier, consent, do-not-contact flag and phone stayed the same.

    A period starts with the version that changed something and ends where the
    next one starts; the last has no end. A value that returns starts a new period.
    """
    patient = Window.partitionBy("patient_id")
    in_order = patient.orderBy("intake_ts")
    record = F.struct(*_RECORD)
    versions = record_versions(intake).select(
        "*",
        F.row_number().over(in_order).alias("_n"),
        F.count("*").over(patient).alias("_all"),
        record.eqNullSafe(F.lag(record).over(in_order)).alias("_same"),
    )
    return versions.where(~F.col("_same")).select(
        "patient_id",
        F.col("intake_ts").alias("valid_from"),
        F.lead("intake_ts").over(in_order).alias("valid_to"),
        *_RECORD,
        (F.coalesce(F.lead("_n").over(in_order), F.col("_all") + 1) - F.col("_n")).cast("bigint").alias("version_count"),
    )


def _listed(*rules: tuple[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in rules]))


def contact_compliance_audit(intake: DataFrame, clean: DataFrame) -> DataFrame:
    """Texts sent although the record valid at that moment, or an earlier opt-out, forbade it.

    A record counts from its own intake time on, an opt-out only after its
    time. A missing flag forbids contact. Later records and events change nothing.
    """
    kind = F.when(F.col("event_type") == SENT, 1).otherwise(2)
    events = clean.where(F.col("event_type").isin(SENT, OPT_OUT)).select(
        "patient_id", F.col("event_ts").alias("ts"), kind.alias("kind"), "event_id", "campaign_id",
        F.when(kind == 2, F.col("event_ts")).alias("opt_out_ts"),
    )
    records = record_versions(intake).select(
        "patient_id", F.col("intake_ts").alias("ts"), F.lit(0).alias("kind"),
        F.struct("do_not_contact", "consent_sms").alias("record"),
    )
    # At equal times a record comes before a send and an opt-out after it.
    timeline = events.unionByName(records, allowMissingColumns=True)
    last_record = F.when(F.col("kind") == 0, F.struct("ts", "record"))
    so_far = {"latest": ("max", last_record), "last_opt_out_ts": ("max", F.col("opt_out_ts"))}
    sends = running(timeline, ["patient_id"], ["ts", "kind"], so_far).where("kind = 1").withColumn("record", F.col("latest.record"))
    known = F.col("record").isNotNull()
    violations = _listed(
        ("NO_RECORD", ~known),
        ("DO_NOT_CONTACT", known & ~F.col("record.do_not_contact").eqNullSafe(False)),
        ("NO_CONSENT", known & ~F.col("record.consent_sms").eqNullSafe(True)),
        ("OPT_OUT", F.col("last_opt_out_ts").isNotNull()),
    )
    return sends.select(
        "event_id", "campaign_id", "patient_id", F.col("ts").alias("event_ts"), violations.alias("violations"), "last_opt_out_ts"
    ).where(F.size("violations") > 0)


def response_attribution(clean: DataFrame) -> DataFrame:
    """Replies, clicks, bookings and opt-outs with the campaign's last text before each, and how many there were.

    Events without a campaign form a campaign of their own. A text sent at the
    very time of the response counts as before it.
    """
    is_send = F.col("event_type") == SENT
    events = clean.where(F.col("event_type").isin(SENT, *RESPONSE_TYPES)).select(
        "event_id", "campaign_id", "patient_id", "event_type", "event_ts",
        (~is_send).alias("is_response"),
    )
    last_send = F.when(is_send, F.struct("event_ts", "event_id"))
    so_far = {"send": ("max", last_send), "sends_before": ("sum", is_send.cast("long"))}
    traced = running(events, ["patient_id", "campaign_id"], ["event_ts", "is_response", "event_id"], so_far)
    waited = (F.unix_micros("event_ts") - F.unix_micros("send.event_ts")) / F.lit(1e6)
    return traced.where("is_response").select(
        "event_id", "campaign_id", "patient_id", "event_type", "event_ts", "sends_before",
        F.col("send.event_id").alias("send_event_id"), F.col("send.event_ts").alias("send_ts"),
        waited.alias("seconds_to_response"),
    )
