"""Exactly-once state kept by micro-batch streams.

Two pieces, both plain Parquet folders under a shared path:

* ``ChangeLog`` - every micro-batch's rows, one partition per batch id. A
  replayed batch (the stream stopped after writing but before committing)
  overwrites its own partition with the same rows, so nothing is doubled.
* ``VersionedTable`` - a derived table rewritten per batch into ``v=<id>``;
  readers take the newest finished version. A version is built from the
  previous one, so replaying a batch rebuilds the same version.

A micro-batch's result is built from the previous version and the batch's
own rows or changes, never from a rescan of everything seen so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class ChangeLog:
    """Append-only rows per micro-batch, idempotent per batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str] = ()):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.partition_cols = list(partition_cols)

    def append(self, df: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/{BATCH_COL}={batch_id}"
        writer = df.select(*self.schema.fieldNames()).write.mode("overwrite")
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        writer.parquet(target)

    def read(self) -> DataFrame:
        done = [c for c in _children(self.spark, self.path)
                if c.startswith(f"{BATCH_COL}=") and _exists(self.spark, f"{self.path}/{c}/_SUCCESS")]
        if not done:
            return self.spark.createDataFrame(
                [], T.StructType(self.schema.fields + [T.StructField(BATCH_COL, T.LongType())])
            )
        paths = [f"{self.path}/{c}" for c in done]
        full = T.StructType(self.schema.fields + [T.StructField(BATCH_COL, T.LongType())])
        return self.spark.read.schema(full).option("basePath", self.path).parquet(*paths)


class VersionedTable:
    """A table rewritten per micro-batch into numbered versions."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _versions(self) -> list[int]:
        out = []
        for c in _children(self.spark, self.path):
            if c.startswith("v=") and _exists(self.spark, f"{self.path}/{c}/_SUCCESS"):
                out.append(int(c[2:]))
        return sorted(out)

    def latest(self, before: int | None = None) -> DataFrame | None:
        vs = [v for v in self._versions() if before is None or v < before]
        if not vs:
            return None
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={vs[-1]}")

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``version`` (replacing a half-written one) and return it as written."""
        target = f"{self.path}/v={version}"
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(target)
        return self.spark.read.schema(self.schema).parquet(target)

    def current(self) -> DataFrame:
        t = self.latest()
        return t if t is not None else self.spark.createDataFrame([], self.schema)


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
