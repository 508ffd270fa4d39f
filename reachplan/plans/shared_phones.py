"""Opt-outs that reach everyone behind a phone, since a text goes to a phone and not to a patient."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.config import OPT_OUT
from reachplan.functions.columns import is_valid_phone
from reachplan.operators.graph import connected_components
from reachplan.operators.running import running
from reachplan.plans.history import patient_record_history

FOREVER = dt.datetime(9999, 12, 31)


def phone_links(periods: DataFrame) -> DataFrame:
    """Links ``patient_id``-``other_id`` that join all patients who held a phone at the same time.

    Overlapping periods aren't paired. A period is linked to the one that, of
    those that began before it, lasts longest; if that one has ended, all have.
    So a phone gives no more links than it has periods, and the same groups.
    """
    held = periods.where(is_valid_phone("phone_e164")).select(
        "patient_id", "phone_e164", "valid_from", F.coalesce("valid_to", F.lit(FOREVER)).alias("until")
    )
    longest = {"holder": ("max", F.struct("until", "patient_id"))}
    order = ["valid_from", "until", "patient_id"]
    traced = running(held, ["phone_e164"], order, longest, inclusive=False)
    return traced.where("holder.until > valid_from and holder.patient_id != patient_id").select("patient_id", F.col("holder.patient_id").alias("other_id"))


def shared_phone_suppression(intake: DataFrame, clean: DataFrame) -> DataFrame:
    """Everyone whom an opt-out covers: the patient, and all who share a phone directly or through others.

    Two patients share a phone if both held the same valid number at the same
    moment of their record history. ``group_id`` is the group's smallest patient
    id. Patients without an intake record are a group of their own.
    """
    groups = connected_components(phone_links(patient_record_history(intake)), "patient_id", "other_id")
    own = clean.where(F.col("event_type") == OPT_OUT).groupBy("patient_id").agg(F.min("event_ts").alias("own_ts"))
    # One row for each grouped patient, and for each opted-out one outside of groups.
    members = groups.withColumnRenamed("node", "patient_id").join(own, "patient_id", "full").select(
        "patient_id", F.coalesce("root", "patient_id").alias("group_id"), "own_ts"
    )
    totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.count("own_ts").alias("group_opt_outs"), F.min("own_ts").alias("first_opt_out_ts")
    )
    return members.join(totals.where("group_opt_outs > 0"), "group_id").select(
        "patient_id", "group_id", "group_size", "group_opt_outs", F.col("own_ts").isNotNull().alias("has_own_opt_out"), "first_opt_out_ts"
    )
