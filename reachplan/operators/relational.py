"""Relational building blocks shared by the plans: latest row per key, upsert,
guarded insert and distributed ranking.

They take keys and orderings as arguments, so each plan states its own rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachplan.session import checkpoint_root

# Spark's top-k keeps a heap of k rows per input partition and merges all the
# heaps in one task, which therefore receives up to partitions * k rows. Up to
# this many rows that merge is cheap; beyond it the rows are ranked with the
# range-partitioned numbering below, which has no single-task step.
TOP_K_MAX_ROWS = 2_000_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (callers put newest first).

    A ``row_number() == 1`` filter lets Spark apply a group limit on both sides
    of the shuffle, so only one candidate row per key and map task is moved.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """New state of ``target`` after merging ``source`` on ``keys``.

    Target rows whose key appears in the source are replaced by the source row;
    the rest stay unchanged; nothing is deleted. The source must be unique on
    its keys, as a MERGE would require.
    """
    cols = target.columns
    return _anti_join(target, source, keys).select(*cols).unionByName(source.select(*cols))


def guarded_insert(existing: DataFrame, new_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new_rows`` whose key matches no existing row (NOT EXISTS on ``keys``)."""
    return _anti_join(new_rows, existing, keys)


def _anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``other``; a NULL key part never matches.

    Rows with a NULL key part skip the join, so however many there are they do
    not all hash to one task.
    """
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    other_keys = other.select(*keys).distinct()
    matched_side = df.filter(~has_null).join(other_keys, list(keys), "left_anti")
    return matched_side.unionByName(df.filter(has_null))


def _number_sorted(ordered: DataFrame, order: Sequence[Column], rank_col: str) -> DataFrame:
    """1-based positions for rows already range-partitioned and sorted by ``order``.

    Each partition's rows get a per-partition index; adding the row count of all
    earlier partitions gives the global position. The partition counts form a
    table of one row per partition, small and bounded by the partition count.
    """
    spark = ordered.sparkSession
    checkpoint_root(spark)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    # Freeze the partitioning (range bounds come from sampling) so that counting
    # and numbering see the same rows; a reliable checkpoint survives lost executors.
    frozen = tagged.checkpoint(eager=True)
    counts = frozen.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    first_id = F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        frozen.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_offset") + (F.col("_mid") - first_id) + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Gap-free 1..n positions in a total ``order`` without moving all rows to one task.

    Rows are range-partitioned on the order, sorted within partitions and
    numbered with per-partition offsets (see ``_number_sorted``).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return _number_sorted(ordered, order, rank_col)


def number_rows(df: DataFrame, order: Sequence[Column], expected_rows: int, rank_col: str = "rank") -> DataFrame:
    """1..n positions for a result of known size: one window when small, the distributed rank otherwise."""
    if expected_rows <= TOP_K_MAX_ROWS:
        return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return global_rank(df, order, rank_col)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k.

    When ``k`` times the number of input partitions is small, Spark's top-k
    (a bounded heap per partition, merged in one task) is used; otherwise
    everything is ranked in a distributed way and ranks up to ``k`` are kept.
    The inputs here come out of a shuffle (aggregation or join), so their
    partition count is the session's shuffle partition count at most; it is
    read from the configuration rather than by planning the input.
    """
    if k <= 0:
        return df.withColumn(rank_col, F.lit(None).cast("bigint")).limit(0)
    spark = df.sparkSession
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    if k * partitions <= TOP_K_MAX_ROWS:
        head = df.orderBy(*order).limit(k)
        # ``head`` holds at most k rows in one partition, so this window is bounded.
        return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return global_rank(df, order, rank_col).filter(F.col(rank_col) <= k)


# Largest table ``bounded_broadcast`` ships to every executor.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A broadcast copy of ``df`` when it has at most ``max_rows`` rows, else ``df`` itself.

    Tables such as one row per campaign week are small by nature but computed
    from large inputs; joining them on their few keys with a shuffle would send
    each key's large side to one task. Collecting at most ``max_rows + 1`` rows
    proves the size before broadcasting; beyond the bound the caller's join
    stays a shuffle join (adaptive execution splits skewed partitions).
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def collect_small(df: DataFrame, max_rows: int) -> list:
    """Collect a result known to be small, failing loudly if it is not."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows, got more")
    return rows
