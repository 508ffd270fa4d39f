"""Days on which a campaign's share of undelivered texts changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.functions.columns import utc_date

DELIVERED = "DELIVERED"
UNDELIVERED = ("FAILED", "UNDELIVERABLE")
#: Sums of logarithms closer than this count as equal.
EQUAL = 1e-9


def split_days(attempts: np.ndarray, failures: np.ndarray) -> list[int]:
    """First day of each period of the best split of consecutive days.

    The best split has the highest likelihood of the failures when every period
    has a failure rate of its own, less the logarithm of the number of days for
    each further period. Fewer periods win a tie, then earlier breaks.
    """
    days = len(attempts)
    n, f = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (attempts, failures))
    cost = np.log(days)
    # For the days from k on: value of the best split, its number of periods, and the start of its second period.
    value, periods, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days, int)
    for k in range(days - 1, -1, -1):
        total, failed = n[k + 1:] - n[k], f[k + 1:] - f[k]
        fit = sum(x * np.log(np.where(x > 0, x, 1) / total) for x in (failed, total - failed))
        candidates = fit + value[k + 1:] - cost * (periods[k + 1:] > 0)
        good = np.flatnonzero(candidates >= candidates.max() - EQUAL)
        best = good[periods[k + 1 + good].argmin()]
        value[k], periods[k], following[k] = candidates[best], 1 + periods[k + 1 + best], k + 1 + best
    starts, k = [], 0
    while k < days:
        starts.append(k)
        k = int(following[k])
    return starts


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    starts = split_days(days["attempts"].to_numpy(), days["failures"].to_numpy())
    period = np.repeat(np.arange(len(starts)), np.diff([*starts, len(days)]))
    found = days.groupby(period).agg(first_day=("day", "first"), last_day=("day", "last"), attempts=("attempts", "sum"), failures=("failures", "sum"))
    return found.assign(campaign_id=days["campaign_id"].iloc[0], failure_rate=found["failures"] / found["attempts"])


def delivery_break_points(clean: DataFrame) -> DataFrame:
    """Periods with a steady share of undelivered texts, per campaign.

    Events are counted per day first, so a campaign's part of the search has one
    row for each of its days. Events without a campaign form one of their own.
    """
    daily = clean.where(F.col("event_type").isin(DELIVERED, *UNDELIVERED)).groupBy("campaign_id", utc_date("event_ts").alias("day")).agg(
        F.count("*").alias("attempts"), F.count(F.when(F.col("event_type") != DELIVERED, 1)).alias("failures")
    )
    columns = "campaign_id string, first_day date, last_day date, attempts long, failures long, failure_rate double"
    return daily.groupBy("campaign_id").applyInPandas(_periods, columns)
