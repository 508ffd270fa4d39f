"""Readers and writers of the pipeline's tables.

Tables are Parquet folders or files. They are read under their declared
schema; writes derive a real date column for partitioning, because Parquet
tables cannot partition by an expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachplan.session import apply_session_conf
from reachplan.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` under its declared schema.

    All times are UTC: days are UTC days and run times are UTC wall-clock
    values, so the session time zone is set to UTC before any job reads input.
    """
    apply_session_conf(spark)
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def partition_column(ts_col: str) -> str:
    return f"{ts_col}_date"


def write_layer(df: DataFrame, path: str, mode: str = "append", partition_ts: str | None = None,
                cluster_by: tuple[str, ...] = ()) -> None:
    """Write a layer table.

    ``mode`` is ``append`` for landing and ledgers, ``overwrite`` for rebuilt
    snapshots (always into a new folder: a Parquet table being read must not be
    overwritten in place). ``partition_ts`` names a timestamp whose UTC day
    becomes the partition column; ``cluster_by`` columns are sorted within
    each file so Parquet min/max statistics can skip row groups.
    """
    out = df
    parts: list[str] = []
    if partition_ts:
        pcol = partition_column(partition_ts)
        out = out.withColumn(pcol, F.to_date(F.col(partition_ts)))
        parts = [pcol]
        # Rebalance on the day: rows of a day meet in few writer tasks, so
        # each task writes files for one or two days instead of every day it
        # happens to hold; adaptive execution splits a heavy day across tasks
        # and merges small ones, without a sampling pass over the input.
        out = out.hint("rebalance", *parts)
    if parts or cluster_by:
        out = out.sortWithinPartitions(*parts, *cluster_by)
    writer = out.write.mode(mode)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def read_layer(spark: SparkSession, path: str, schema: T.StructType, partition_ts: str | None = None,
               parts: tuple[str, ...] = ()) -> DataFrame:
    """Read a table written by ``write_layer`` back under its declared columns; ``parts`` names folders of it."""
    full = schema
    if partition_ts:
        full = T.StructType(schema.fields + [T.StructField(partition_column(partition_ts), T.DateType(), True)])
    return spark.read.schema(full).option("basePath", path).parquet(*(parts or (path,))).select(*schema.fieldNames())
