"""Sends that the vendor never answered, found while sends and receipts stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachplan.config import FAILED, PLANNED, SENT
from reachplan.sources import schemas
from reachplan.streaming.outcomes import _run, read_stream

SEND_KEYS = ["dispatch_id", "campaign_id", "week_num", "patient_id", "dispatch_ts"]


def _keep(stream: DataFrame, path: str) -> DataFrame:
    """Append a stream's new rows to a table exactly once."""
    _run(stream.writeStream.format("parquet").option("path", f"{path}/rows"), f"{path}/checkpoint")
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{path}/rows")


def sends_without_receipt(spark: SparkSession, ledger: str, receipts: str, state: str, wait: str = "24 hours", lateness: str | None = None, max_files: int | None = None) -> DataFrame:
    """Sends whose ``wait`` has passed without a receipt, by the time of the latest receipt.

    New files of both folders are read since the last call with the same ``state``
    folder, and a call that was stopped is carried on, so nothing is lost or
    counted twice. Sends and receipts meet in a join of the two streams that
    remembers both sides: either may come first, and a receipt that arrives late
    but was made in time still answers its send.

    What the join remembers grows with the history. With ``lateness`` it forgets
    rows that much older than the newest ones, and a receipt that arrives even
    later no longer counts.
    """
    deadline = F.col("dispatch_ts") + F.expr(f"interval {wait}")
    planned = read_stream(spark, ledger, schemas.DISPATCH_LEDGER, max_files)
    planned = planned.where(F.col("dispatch_id").isNotNull() & F.col("send_status").isin(PLANNED, SENT, FAILED))
    sends = _keep(planned.select(*SEND_KEYS, deadline.alias("deadline_ts")), f"{state}/sends")
    received = read_stream(spark, receipts, schemas.SEND_RECEIPTS, max_files).select(F.col("dispatch_id").alias("receipt_for"), "receipt_ts")
    clock = _keep(received, f"{state}/receipts").agg(F.max("receipt_ts").alias("now"))

    new_sends = read_stream(spark, f"{state}/sends/rows", sends.schema, max_files)
    new_receipts = read_stream(spark, f"{state}/receipts/rows", received.schema, max_files)
    if lateness:
        new_sends, new_receipts = new_sends.withWatermark("dispatch_ts", lateness), new_receipts.withWatermark("receipt_ts", lateness)
    in_time = F.expr("receipt_for = dispatch_id and receipt_ts >= dispatch_ts and receipt_ts <= deadline_ts")
    answered = _keep(new_sends.join(new_receipts, in_time).select(*SEND_KEYS), f"{state}/answered")

    same_send = [sends[k].eqNullSafe(answered[k]) if k in ("campaign_id", "week_num", "patient_id") else sends[k] == answered[k] for k in SEND_KEYS]
    due = sends.join(F.broadcast(clock)).where("deadline_ts <= now").drop("now")
    return due.join(answered, same_send, "left_anti").distinct()
