"""Helpers shared by the operators of this package."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachplan.session import work_dir


#: The folder that holds this library.
HOME = str(Path(__file__).resolve().parents[2])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder. Also lets Python workers find this library where the session's process does."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", HOME)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared work folder and read it back.

    Cuts the lineage at a copy that every executor can read, so a lost executor
    costs a reread and not a recomputation.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, stratum: str, per_stratum: int) -> DataFrame:
    """About ``per_stratum`` rows of each value of ``stratum``, chosen by a hash of ``key``.

    The number of strata must be small (languages, grades). Rows are chosen by
    value, so a rerun and any partitioning give the same sample.
    """
    counts = {r[0]: r[1] for r in df.groupBy(stratum).count().collect() if r[0] is not None}
    if not counts:
        return df.limit(0)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_stratum / n)]), F.col(stratum))
    return df.where(F.col(stratum).isNotNull()).where(F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003.0 < share)


def crc_remainder(key: str, parts: int) -> Column:
    """CRC-32 of the key's decimal text modulo ``parts``: a stable fold number."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


class Memo(dict):
    """Remembers ``compute(key)`` for up to ``limit`` keys; later keys are computed each time.

    Words follow a steep frequency curve, so the keys met first hold most of
    the later look-ups, and memory stays bounded on any input.
    """

    def __init__(self, compute, limit: int = 600_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < self.limit:
            self[key] = value
        return value


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` items over the links ``a[i]-b[i]``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, jumped := new[new]):
            new = jumped
        if np.array_equal(new, root):
            return root
        root = new
