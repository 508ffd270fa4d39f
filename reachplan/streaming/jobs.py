"""Streaming jobs run over a data folder: each treats a table as arriving files.

Every job keeps its progress and state under a fresh folder of the session's
shared checkpoint location, runs until the available input is consumed, and
returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachplan.session import work_dir
from reachplan.sources.tables import table_path
from reachplan.streaming import outcomes, receipts


def land_outcomes_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land outcome files into bronze exactly once."""
    root = work_dir(spark, "land_outcomes_stream")
    return outcomes.land_outcomes_incremental(
        spark, table_path(data_dir, "outreach_outcomes_raw"), f"{root}/bronze", f"{root}/checkpoint"
    )


def stream_outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patient opt-out and scheduled flags from the outcome stream."""
    root = work_dir(spark, "outcome_flags_stream")
    return outcomes.stream_outcome_flags(
        spark, table_path(data_dir, "outreach_outcomes_raw"), f"{root}/state", f"{root}/checkpoint"
    )


def stream_daily_outreach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-campaign counts from the outcome stream."""
    root = work_dir(spark, "daily_counts_stream")
    return outcomes.stream_daily_outreach_counts(
        spark, table_path(data_dir, "outreach_outcomes_raw"), f"{root}/state", f"{root}/checkpoint"
    )


def stream_intake_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest intake row per patient from the intake stream."""
    root = work_dir(spark, "intake_snapshot_stream")
    return outcomes.stream_intake_current_snapshot(
        spark, table_path(data_dir, "patient_intake"), f"{root}/state", f"{root}/checkpoint"
    )


def sends_without_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends without a vendor receipt within a day, from the ledger and receipt streams."""
    state = work_dir(spark, "unanswered_sends")
    return receipts.sends_without_receipt(spark, table_path(data_dir, "dispatch_ledger"), table_path(data_dir, "send_receipts"), state)
