"""Running values along an order, for keys that may hold any share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachplan.session import checkpoint_root


#: How values of a key are put together: the aggregate, and the sum of two partial ones.
_COMBINE = {
    "max": (F.max, F.greatest),
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
}


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Mapping[str, tuple[str, Column]], inclusive: bool = True) -> DataFrame:
    """Adds to each row the largest value or the sum so far among the rows of its key, nulls ignored.

    ``values`` maps new column names to ``"max"`` or ``"sum"`` and the column. To
    carry the last value along, take the largest struct that starts with the
    ``order`` columns. Without ``inclusive`` only the rows before a row count.

    A plain window would send a key to one task. Here rows are cut into ranges of
    key and order, windows run within a range, and what a key's earlier ranges
    reached is added from a table of at most one row per range.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    source = df.select("*", *[c.alias(f"_of_{name}") for name, (_, c) in values.items()])
    # The ranges come from sampling, so they are fixed before anything is derived from them.
    rows = source.repartitionByRange(n, *keys, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    total = {name: _COMBINE[how][0] for name, (how, _) in values.items()}
    both = {name: _COMBINE[how][1] for name, (how, _) in values.items()}

    key = F.struct(*keys)
    heads = rows.groupBy("_range").agg(F.min(key).alias("_head"))
    cut_keys = rows.join(F.broadcast(heads.select("_head").distinct()), key.eqNullSafe(F.col("_head")), "left_semi")
    reached = cut_keys.groupBy("_range", *keys).agg(*[total[name](f"_of_{name}").alias(name) for name in values])
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = reached.select(F.col("_range").alias("_at"), key.alias("_key"), *[total[name](name).over(earlier).alias(f"_before_{name}") for name in values])
    carried = carried.join(F.broadcast(heads), (F.col("_at") == F.col("_range")) & F.col("_key").eqNullSafe(F.col("_head")), "left_semi")

    last = Window.currentRow if inclusive else -1
    so_far = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    joined = rows.join(F.broadcast(carried), (F.col("_range") == F.col("_at")) & key.eqNullSafe(F.col("_key")), "left")
    return joined.select(*df.columns, *[both[name](total[name](f"_of_{name}").over(so_far), F.col(f"_before_{name}")).alias(name) for name in values])
