"""Structured Streaming jobs over the arriving feeds.

* ``land_outcomes_incremental`` - new outcome files appended to bronze exactly
  once (the file sink's commit log plus the checkpoint's source offsets).
* ``stream_outcome_flags`` - per-patient opt-out and scheduled flags kept
  current as events arrive, out of order and late.
* ``stream_daily_outreach_counts`` - daily per-campaign counts over clean
  (deduplicated, latest-delivery) events, late rows included.
* ``stream_intake_current_snapshot`` - the latest intake row per patient.

Late and redelivered rows are never dropped (no watermark discards them). The
outcome streams keep each event id's winning delivery in Spark's state store
(a streaming aggregation) and turn every change of winner into -1/+1 rows,
which update the result tables by deltas; the intake snapshot keeps each
patient's newest row the same way and replaces the rows of touched patients.
Results equal the batch rules over all rows seen so far, whatever the order
and timing of arrival.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachplan.config import OPT_OUT, SCHEDULED, SENT
from reachplan.functions.columns import utc_date
from reachplan.operators.relational import bounded_broadcast, collect_small, latest_per_key
from reachplan.plans.silver import normalize_outcomes
from reachplan.session import apply_session_conf
from reachplan.sources import schemas
from reachplan.streaming.state import (
    BATCH_COL,
    ChangeLog,
    VersionedTable,
    null_safe_keys,
)

FLAGS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("has_opted_out", T.BooleanType()),
        T.StructField("already_scheduled", T.BooleanType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("last_event_ts", T.TimestampType()),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("sends", T.LongType()),
        T.StructField("opt_outs", T.LongType()),
        T.StructField("scheduled", T.LongType()),
    ]
)

SNAPSHOT_COLS = [
    "patient_id", "intake_ts", "risk_tier", "risk_score_raw", "consent_sms", "do_not_contact", "phone_e164",
    "last_pcp_visit_dt", "chronic_condition_count", "no_show_count_12m", "preferred_language", "_ingested_at",
]
SNAPSHOT_SCHEMA = T.StructType([schemas.PATIENT_INTAKE[c] for c in SNAPSHOT_COLS])


def source_path(path: str) -> str:
    """A stream source for ``path``: a folder as is, a single file as a one-name glob."""
    if path.endswith("/") or not os.path.splitext(path)[1]:
        return path
    parent, name = path.rsplit("/", 1)
    return f"{parent}/{{{name}}}"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    apply_session_conf(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_path(path))


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def land_outcomes_incremental(spark: SparkSession, source: str, bronze: str, checkpoint: str,
                              max_files: int | None = None) -> DataFrame:
    """Append each new outcome file to bronze once; returns the bronze table.

    A NULL landing time becomes the micro-batch's timestamp. The Parquet file
    sink commits each batch in its metadata log, and readers of ``bronze`` see
    only committed files, so a stop and restart neither loses nor doubles rows.
    """
    stream = read_stream(spark, source, schemas.OUTREACH_OUTCOMES_RAW, max_files)
    landed = stream.withColumn("_ingested_at", F.coalesce(F.col("_ingested_at"), F.current_timestamp())).withColumn(
        "event_ts_date", F.to_date("event_ts")
    )
    _run(landed.writeStream.format("parquet").partitionBy("event_ts_date").option("path", bronze), checkpoint)
    return spark.read.parquet(bronze).select(*schemas.names(schemas.OUTREACH_OUTCOMES_RAW))


# Fields of an event's winning delivery, in the order that decides which
# delivery wins (the clean-event rule: newest landing time, NULL oldest, then
# newest event time; content breaks exact ties).
WINNER_FIELDS = [
    "_ingested_at", "event_ts", "event_type", "event_subtype", "vendor_status_code", "appointment_id",
    "campaign_id", "patient_id", "appointment_dt",
]
CHANGE_COLS = ["event_id", "patient_id", "campaign_id", "event_type", "event_ts", "sign"]
# The winner log is split into this many event-id buckets, so a lookup of
# redelivered events reads only the buckets those events fall in.
WINNER_BUCKETS = 16
WINNER_LOG_SCHEMA = T.StructType(
    [T.StructField("event_id", T.StringType())]
    + [schemas.OUTREACH_OUTCOMES[f] for f in WINNER_FIELDS]
    + [T.StructField("bucket", T.IntegerType())]
)
UPDATE_SCHEMA = T.StructType(WINNER_LOG_SCHEMA.fields[:-1] + [T.StructField("_new", T.BooleanType())])


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(WINNER_BUCKETS)).cast("int")


def winner_updates(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """A stream of each touched event id's current winning delivery.

    A streaming aggregation keyed by event id keeps ``max(struct(...))`` of its
    valid deliveries in Spark's state store (JVM side, one row per event) and
    emits, per micro-batch, the winner of every event the batch touched, with
    the batch times at which the event was first and last seen. An event whose
    first and last batch times are equal is new in this batch.
    """
    stream = normalize_outcomes(read_stream(spark, source, schemas.OUTREACH_OUTCOMES_RAW, max_files))
    return (
        stream.withColumn("_seen", F.current_timestamp())
        .groupBy("event_id")
        .agg(
            F.max(F.struct(*WINNER_FIELDS)).alias("w"),
            F.min("_seen").alias("_first_seen"),
            F.max("_seen").alias("_last_seen"),
        )
        .select("event_id", "w.*", (F.col("_first_seen") == F.col("_last_seen")).alias("_new"))
    )


def winner_changes(updates: DataFrame, log: ChangeLog, batch_id: int) -> DataFrame:
    """-1/+1 rows for events whose winner changed in this micro-batch; logs the new winners.

    Only events seen in an earlier batch need their previous winner, which is
    the latest logged winner from an earlier batch; new events only add +1.
    """
    old_ids = updates.filter(~F.col("_new")).select("event_id")
    buckets = [r[0] for r in collect_small(old_ids.select(_bucket()).distinct(), WINNER_BUCKETS)]
    earlier = (
        log.read()
        .filter((F.col(BATCH_COL) < batch_id) & F.col("bucket").isin(buckets))
        .join(bounded_broadcast(old_ids), ["event_id"], "left_semi")
    )
    previous = latest_per_key(earlier, ["event_id"], [F.col(BATCH_COL).desc()]).select(
        "event_id", *[F.col(f).alias(f"_p{i}") for i, f in enumerate(WINNER_FIELDS)]
    )
    joined = updates.join(previous, ["event_id"], "left")
    same = F.lit(True)
    for i, f in enumerate(WINNER_FIELDS):
        same = same & F.col(f).eqNullSafe(F.col(f"_p{i}"))
    had_previous = F.col("_p1").isNotNull()
    changed = joined.filter(~(had_previous & same))
    log.append(changed.withColumn("bucket", _bucket()).select(*WINNER_LOG_SCHEMA.fieldNames()), batch_id)
    pos = {f: i for i, f in enumerate(WINNER_FIELDS)}
    added = changed.select("event_id", "patient_id", "campaign_id", "event_type", "event_ts",
                           F.lit(1).alias("sign"))
    removed = changed.filter(had_previous).select(
        "event_id",
        F.col(f"_p{pos['patient_id']}").alias("patient_id"),
        F.col(f"_p{pos['campaign_id']}").alias("campaign_id"),
        F.col(f"_p{pos['event_type']}").alias("event_type"),
        F.col(f"_p{pos['event_ts']}").alias("event_ts"),
        F.lit(-1).alias("sign"),
    )
    return added.unionByName(removed)


FLAG_STATE_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("opt_outs", T.LongType()),
        T.StructField("bookings", T.LongType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("last_event_ts", T.TimestampType()),
    ]
)


def _flag_view(table: DataFrame) -> DataFrame:
    return table.select(
        "patient_id",
        (F.col("opt_outs") > 0).alias("has_opted_out"),
        (F.col("bookings") > 0).alias("already_scheduled"),
        "event_count",
        "last_event_ts",
    )


def stream_outcome_flags(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Per-patient opt-out and booking flags over clean events, updated from winner changes.

    Each micro-batch turns its -1/+1 changes into per-patient deltas (opt-out
    count, booking count, event count, newest event time) and adds them to the
    previous table version, so a batch costs its own size plus one pass over
    the per-patient table; a patient holding many events costs one row. Only
    when a change removes a patient's newest event time is that patient's
    newest time recomputed from the logged winners.
    """
    log = ChangeLog(spark, f"{state_dir}/winners", WINNER_LOG_SCHEMA, partition_cols=("bucket",))
    staged = VersionedTable(spark, f"{state_dir}/updates", UPDATE_SCHEMA)
    table = VersionedTable(spark, f"{state_dir}/flags", FLAG_STATE_SCHEMA)

    def batch(updates: DataFrame, batch_id: int) -> None:
        # The micro-batch is read several times below: write it once and read it back.
        updates = staged.write(updates, batch_id)
        changes = winner_changes(updates, log, batch_id)
        sign = F.col("sign").cast("long")
        t = F.col("event_type")
        deltas = changes.groupBy("patient_id").agg(
            F.sum(F.when(t == OPT_OUT, sign).otherwise(0)).alias("d_opt"),
            F.sum(F.when(t == SCHEDULED, sign).otherwise(0)).alias("d_book"),
            F.sum(sign).alias("d_count"),
            F.max(F.when(sign > 0, F.col("event_ts"))).alias("added_ts"),
            F.max(F.when(sign < 0, F.col("event_ts"))).alias("removed_ts"),
        )
        prev = table.latest(before=batch_id)
        if prev is None:
            prev = spark.createDataFrame([], FLAG_STATE_SCHEMA)
        j = prev.join(deltas, ["patient_id"], "full_outer")
        zero = F.lit(0).cast("long")
        stale = F.coalesce(F.col("removed_ts") >= F.col("last_event_ts"), F.lit(False))
        merged = j.select(
            "patient_id",
            (F.coalesce("opt_outs", zero) + F.coalesce("d_opt", zero)).alias("opt_outs"),
            (F.coalesce("bookings", zero) + F.coalesce("d_book", zero)).alias("bookings"),
            (F.coalesce("event_count", zero) + F.coalesce("d_count", zero)).alias("event_count"),
            F.when(stale, F.lit(None).cast("timestamp"))
            .otherwise(F.greatest("last_event_ts", "added_ts")).alias("last_event_ts"),
            stale.alias("_stale"),
        )
        redo = merged.filter("_stale").select("patient_id")
        logged = log.read()
        # An event's winner may have moved to another patient, so take the
        # latest winner of every event these patients ever held, then keep theirs.
        ids = logged.join(redo, ["patient_id"], "left_semi").select("event_id").distinct()
        winners = latest_per_key(logged.join(ids, ["event_id"], "left_semi"), ["event_id"], [F.col(BATCH_COL).desc()])
        fixed = (
            winners.join(redo, ["patient_id"], "left_semi")
            .groupBy("patient_id")
            .agg(F.max("event_ts").alias("_fixed_ts"))
        )
        out = merged.join(fixed, ["patient_id"], "left").select(
            "patient_id", "opt_outs", "bookings", "event_count",
            F.coalesce("last_event_ts", "_fixed_ts").alias("last_event_ts"),
        )
        table.write(out.filter(F.col("event_count") > 0), batch_id)

    _run(winner_updates(spark, source, max_files).writeStream.outputMode("update").foreachBatch(batch), checkpoint)
    return _flag_view(table.current())


DAILY_STATE_SCHEMA = T.StructType(DAILY_SCHEMA.fields + [T.StructField("event_rows", T.LongType())])


def stream_daily_outreach_counts(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                                 max_files: int | None = None) -> DataFrame:
    """Daily per-campaign counts over deduplicated events, late rows included.

    A redelivery that wins can move an event to another day or type; its -1
    change takes it out of the old group and its +1 change adds it to the new
    one. Each micro-batch adds its deltas to the previous (small) daily table.
    """
    log = ChangeLog(spark, f"{state_dir}/winners", WINNER_LOG_SCHEMA, partition_cols=("bucket",))
    staged = VersionedTable(spark, f"{state_dir}/updates", UPDATE_SCHEMA)
    table = VersionedTable(spark, f"{state_dir}/daily", DAILY_STATE_SCHEMA)
    keys = ["campaign_id", "event_date"]

    def batch(updates: DataFrame, batch_id: int) -> None:
        # The micro-batch is read several times below: write it once and read it back.
        updates = staged.write(updates, batch_id)
        changes = winner_changes(updates, log, batch_id)
        sign = F.col("sign").cast("long")
        t = F.col("event_type")
        deltas = changes.groupBy("campaign_id", utc_date("event_ts").alias("event_date")).agg(
            F.sum(F.when(t == SENT, sign).otherwise(0)).alias("d_sends"),
            F.sum(F.when(t == OPT_OUT, sign).otherwise(0)).alias("d_opt"),
            F.sum(F.when(t == SCHEDULED, sign).otherwise(0)).alias("d_sch"),
            F.sum(sign).alias("d_rows"),
        )
        prev = table.latest(before=batch_id)
        if prev is None:
            prev = spark.createDataFrame([], DAILY_STATE_SCHEMA)
        j = prev.join(deltas, null_safe_keys(prev, deltas, keys), "full_outer")
        zero = F.lit(0).cast("long")
        out = j.select(
            F.coalesce(prev.campaign_id, deltas.campaign_id).alias("campaign_id"),
            F.coalesce(prev.event_date, deltas.event_date).alias("event_date"),
            (F.coalesce("sends", zero) + F.coalesce("d_sends", zero)).alias("sends"),
            (F.coalesce("opt_outs", zero) + F.coalesce("d_opt", zero)).alias("opt_outs"),
            (F.coalesce("scheduled", zero) + F.coalesce("d_sch", zero)).alias("scheduled"),
            (F.coalesce("event_rows", zero) + F.coalesce("d_rows", zero)).alias("event_rows"),
        )
        table.write(out.filter(F.col("event_rows") > 0), batch_id)

    _run(winner_updates(spark, source, max_files).writeStream.outputMode("update").foreachBatch(batch), checkpoint)
    return table.current().select(*DAILY_SCHEMA.fieldNames())


def stream_intake_current_snapshot(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                                   max_files: int | None = None) -> DataFrame:
    """Latest intake row per patient (intake time, then landing time, NULL oldest).

    A streaming aggregation keyed by patient keeps ``max(struct(...))`` of the
    patient's rows in Spark's state store, so an older row arriving later never
    replaces a newer one. Each micro-batch emits only the patients it touched,
    which replace their previous rows in the snapshot table.
    """
    table = VersionedTable(spark, f"{state_dir}/snapshot", SNAPSHOT_SCHEMA)
    rest = [c for c in SNAPSHOT_COLS if c not in ("patient_id", "intake_ts", "_ingested_at")]
    ordered = ["intake_ts", "_ingested_at", *rest]
    stream = read_stream(spark, source, schemas.PATIENT_INTAKE, max_files)
    latest = (
        stream.withColumn("risk_tier", F.upper("risk_tier"))
        .groupBy("patient_id")
        .agg(F.max(F.struct(*ordered)).alias("r"))
        .select("patient_id", *[F.col(f"r.{c}").alias(c) for c in ordered])
        .select(*SNAPSHOT_COLS)
    )

    def batch(updates: DataFrame, batch_id: int) -> None:
        previous = table.latest(before=batch_id)
        if previous is None:
            table.write(updates, batch_id)
            return
        kept = previous.join(updates.select("patient_id"), ["patient_id"], "left_anti")
        table.write(kept.unionByName(updates.select(*SNAPSHOT_COLS)), batch_id)

    _run(latest.writeStream.outputMode("update").foreachBatch(batch), checkpoint)
    return table.current()
