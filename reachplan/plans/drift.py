"""Deliveries whose values have shifted against all earlier ones, from stored summaries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Size of a quantile sketch; its ranks are off by about 0.2%.
SKETCH = 2000
#: Parts of equal share into which each distribution is cut to compare it.
PARTS = 500
COLUMNS = ("risk_score_raw", "last_pcp_visit_dt", "chronic_condition_count", "no_show_count_12m")


def delivery_summaries(intake: DataFrame) -> DataFrame:
    """One row per delivery and column: its rows, missing values, and a KLL sketch of the others. Dates count as days."""
    number = {c: F.datediff(c, F.lit("1970-01-01")) if c.endswith("_dt") else F.col(c) for c in COLUMNS}
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.nanvl(x.cast("double"), F.lit(None)).alias("value")) for c, x in number.items()])
    long = intake.where("intake_batch_id is not null").select("intake_batch_id", "intake_ts", F.explode(values).alias("v")).select("*", "v.*")
    return long.groupBy("intake_batch_id", "column_name").agg(
        F.min("intake_ts").alias("first_ts"), F.count("*").alias("row_count"), F.count("value").alias("known"),
        F.kll_sketch_agg_double("value", F.lit(SKETCH)).alias("sketch"),
    )


@F.pandas_udf(T.DoubleType())
def greatest_gap(one: pd.Series, other: pd.Series) -> pd.Series:
    """Greatest gap between two distributions, each given as its ``PARTS`` + 1 quantiles."""

    def gap(a: np.ndarray, b: np.ndarray) -> float:
        points = np.concatenate([a, b])
        return abs(np.searchsorted(a, points, "right") - np.searchsorted(b, points, "right")).max() / PARTS

    return pd.Series([gap(np.asarray(a), np.asarray(b)) for a, b in zip(one, other)], dtype=float)


def feed_drift(summaries: DataFrame) -> DataFrame:
    """Compare each delivery with all earlier ones: the greatest gap between the two shares of values up to any point.

    ``shifted`` marks gaps beyond what chance (at the 1% level) and the sketches
    explain. Summaries of earlier deliveries are merged in order, so no delivery
    is read again.
    """
    earlier = Window.partitionBy("column_name").orderBy("first_ts", "intake_batch_id").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.when(F.col("known") > 0, F.col("sketch"))
    both = summaries.withColumns({
        "before": F.kll_merge_agg_double(filled, F.lit(SKETCH)).over(earlier),
        "known_before": F.coalesce(F.sum("known").over(earlier), F.lit(0)),
    })
    cuts = F.array(*[F.lit(k / PARTS) for k in range(PARTS + 1)])
    quantiles = lambda sketch: F.kll_sketch_get_quantile_double(sketch, cuts)
    comparable = F.col("known") * F.col("known_before") > 0
    judged = both.where(comparable).withColumn("distance", greatest_gap(quantiles("sketch"), quantiles("before")))
    judged = judged.unionByName(both.where(~comparable), allowMissingColumns=True)
    limit = 0.02 + 1.63 * F.sqrt(1 / F.col("known") + 1 / F.col("known_before"))
    return judged.select(
        "intake_batch_id", "column_name", "row_count", (F.col("row_count") - F.col("known")).alias("missing"), "distance",
        F.when(F.col("distance").isNotNull(), F.col("distance") > limit).otherwise(False).alias("shifted"),
    )
