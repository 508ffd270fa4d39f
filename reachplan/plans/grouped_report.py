"""A report for outside readers in which nobody stands out: every group holds at least k patients."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachplan.session import checkpoint_root

#: Grouping columns, with the names of their ranges in the report.
RANGES = {"days_since_pcp_visit": "days", "chronic_condition_count": "chronic", "no_show_count_12m": "no_shows"}
FLAGS = {"is_eligible": "eligible", "has_opted_out": "opted_out", "already_scheduled": "scheduled"}
NAMES, COUNTS = list(RANGES.values()), ["patients", *FLAGS.values()]
#: Groups with at most this many different combinations of values are cut to the end in one task.
LARGEST_LOCAL = 50_000
REPORT = ", ".join([*[f"{n}_{end} long" for n in NAMES for end in ("min", "max")], *[f"{c} long" for c in COUNTS]])


def _best_cut(values: np.ndarray, patients: np.ndarray, least: int) -> tuple[int, int] | None:
    """Imbalance and upper value of the most even cut between two neighbouring values, if one leaves enough on both sides."""
    order = np.argsort(values, kind="stable")
    left = np.cumsum(patients[order])
    right = left[-1] - left
    allowed = np.flatnonzero((np.diff(values[order]) > 0) & (left[:-1] >= least) & (right[:-1] >= least))
    if not len(allowed):
        return None
    best = allowed[np.abs(left[allowed] - right[allowed]).argmin()]
    return int(abs(left[best] - right[best])), int(values[order][best])


def cut_locally(cells: pd.DataFrame, least: int) -> pd.DataFrame:
    """Report rows of one group, cut as long as any column allows it."""
    values, counts = cells[NAMES].to_numpy(np.int64), cells[COUNTS].to_numpy(np.int64)
    todo, rows = [np.arange(len(cells))], []
    while todo:
        group = todo.pop()
        cuts = [(*cut, k) for k in range(len(NAMES)) if (cut := _best_cut(values[group, k], counts[group, 0], least))]
        if cuts:
            _, upper, k = min(cuts)
            low = values[group, k] <= upper
            todo += [group[low], group[~low]]
        else:
            rows.append([*np.stack([values[group].min(0), values[group].max(0)], axis=1).ravel(), *counts[group].sum(0)])
    return pd.DataFrame(rows, columns=[c.split()[0] for c in REPORT.split(", ")])


def _cut_large(cells: DataFrame, least: int) -> DataFrame:
    """One round: halves every group that is too large for a task, at the most even cut over all columns."""
    sizes = cells.groupBy("part").agg(F.count("*").alias("cells"), F.sum("patients").alias("all"))
    large = sizes.where(F.col("cells") > LARGEST_LOCAL)
    by_column = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("value")) for n in NAMES])).alias("v")
    values = cells.join(large, "part").select("part", "all", "patients", by_column).groupBy("part", "all", "v.name", "v.value").agg(F.sum("patients").alias("patients"))
    left = F.sum("patients").over(Window.partitionBy("part", "name").orderBy("value"))
    cuts = values.withColumn("left", left).where((F.col("left") >= least) & (F.col("all") - F.col("left") >= least))
    best = cuts.groupBy("part").agg(F.min(F.struct(F.abs(F.col("all") - 2 * F.col("left")), "name", "value")).alias("cut"))
    side = F.coalesce(*[F.when(F.col("cut.name") == n, (F.col(n) > F.col("cut.value")).cast("string")) for n in NAMES], F.lit(""))
    return cells.join(best, "part", "left").withColumn("part", F.concat("part", F.substring(side, 1, 1))).drop("cut")


def grouped_report(universe: DataFrame, least: int = 11) -> DataFrame:
    """Patients grouped by visit gap and medical history, with how many may be texted, opted out and booked.

    Groups are cut in two between neighbouring values of a column, at the most
    even place, until no cut would leave ``least`` patients on both sides
    (Mondrian's method). So the groups' ranges never overlap. Missing values
    count as 0. Fewer than ``least`` patients give no rows.

    Patients are first counted for each combination of values. Groups with many
    combinations are cut by Spark, all at once in each round; small ones are
    finished one by one within tasks.
    """
    checkpoint_root(universe.sparkSession)
    keys = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(n) for c, n in RANGES.items()]
    cells = universe.select(*keys, *FLAGS).groupBy(*NAMES).agg(F.count("*").alias("patients"), *[F.count_if(c).alias(n) for c, n in FLAGS.items()])
    cells = cells.withColumn("part", F.lit("")).checkpoint()
    if (cells.agg(F.sum("patients")).first()[0] or 0) < least:
        return cells.sparkSession.createDataFrame([], REPORT)
    # A group this large always has a cut: if no column had one, all but a few dozen patients would share one combination.
    while cells.groupBy("part").count().agg(F.max("count")).first()[0] > LARGEST_LOCAL:
        cells = _cut_large(cells, least).checkpoint()
    return cells.groupBy("part").applyInPandas(lambda group: cut_locally(group, least), REPORT)
