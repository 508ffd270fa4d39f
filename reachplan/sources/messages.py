"""Intake messages in JSON: read under the declared schema, with a reason for each one refused."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachplan.sources import schemas

MALFORMED = "MALFORMED"
WRONG_TYPE = "WRONG_TYPE"
MISSING_FIELD = "MISSING_FIELD"
REQUIRED = ("intake_batch_id", "intake_ts", "patient_id")

#: The columns a message carries: all declared ones but the landing time.
FIELDS = [f for f in schemas.PATIENT_INTAKE.fields if f.name != "_ingested_at"]

#: JSON types that a declared type may arrive as; times and dates are text.
_ACCEPTED = {
    T.StringType(): "STRING",
    T.TimestampType(): "STRING",
    T.DateType(): "STRING",
    T.BooleanType(): "BOOLEAN",
    T.LongType(): "BIGINT",
    T.DoubleType(): "BIGINT|DOUBLE|DECIMAL.*",
}


def _typed(field: T.StructField) -> Column:
    """The field's value, or null where its JSON type or its text doesn't fit."""
    path = f"$.{field.name}"
    kind = F.schema_of_variant(F.try_variant_get("_message", path, "variant"))
    value = F.try_variant_get("_message", path, field.dataType.simpleString())
    return F.when(kind.rlike(f"^({_ACCEPTED[field.dataType]})$"), value)


def _sent(field: T.StructField) -> Column:
    """Whether the message holds a value other than null for the field."""
    value = F.try_variant_get("_message", f"$.{field.name}", "variant")
    return value.isNotNull() & ~F.is_variant_null(value)


def parse_intake_messages(messages: DataFrame, text: str = "value") -> DataFrame:
    """Every message as a typed intake row with ``reject_reason`` and its full text in ``raw_record``.

    The reason is the first that applies: ``MALFORMED`` (not a complete JSON
    object; all columns are null), ``WRONG_TYPE`` (a value that doesn't fit its
    declared type; that column is null) or ``MISSING_FIELD`` (no batch id, intake
    time or patient id). It is null for accepted messages.
    """
    read = messages.select(F.col(text).alias("raw_record"), F.try_parse_json(F.col(text)).alias("_message"))
    whole = F.coalesce(F.schema_of_variant("_message").startswith("OBJECT"), F.lit(False))
    rows = read.select(
        "raw_record",
        whole.alias("_whole"),
        F.array(*[_sent(f) for f in FIELDS]).alias("_sent"),
        *[_typed(f).alias(f.name) for f in FIELDS],
    )
    wrong = F.lit(False)
    for k, f in enumerate(FIELDS):
        wrong = wrong | (F.col("_sent")[k] & F.col(f.name).isNull())
    missing = F.lit(False)
    for name in REQUIRED:
        missing = missing | F.col(name).isNull()
    reason = F.when(~F.col("_whole"), MALFORMED).when(wrong, WRONG_TYPE).when(missing, MISSING_FIELD)
    return rows.select(*[f.name for f in FIELDS], reason.alias("reject_reason"), "raw_record")
