"""Generic data-quality operators: repeated keys and rule violations.

A check returns the offending rows; an empty result means it passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "dup_count") -> DataFrame:
    """One row per key value held by more than one row; NULLs group together.

    ``groupBy`` aggregates partially before the shuffle, so a key holding a
    large share of the rows is counted map-side, not in one task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def violating_rows(df: DataFrame, predicate: Column, columns: Sequence[str]) -> DataFrame:
    """Rows matching ``predicate`` (NULL counts as not matching), with ``columns`` copied."""
    return df.filter(F.coalesce(predicate, F.lit(False))).select(*columns)


def tag_violations(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``violations`` (the names of broken rules, in rule order) and ``is_valid``.

    Each rule is ``(name, broken)``; a NULL ``broken`` does not count as broken.
    """
    tags = F.array(*[F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in rules])
    return df.withColumn("violations", F.filter(tags, lambda x: x.isNotNull())).withColumn(
        "is_valid", F.size("violations") == 0
    )
