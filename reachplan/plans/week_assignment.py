"""The week in which a text does each patient most good, for the greatest need served under all caps.

A patient's need grows with the days since the last visit until that term is
capped. So a later week serves more need, but only for patients who are still
below the cap. Patients with the same number of days left to grow are alike but
for their score, which leaves few classes, however many patients there are.
"""

from __future__ import annotations

import datetime as dt
import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.config import CampaignRules
from reachplan.functions.columns import priority_score
from reachplan.operators.relational import number_rows
from reachplan.plans.gold import CALENDAR_KEYS, reserved_counts

#: Scores are compared between classes in steps of this size; within a class they are exact.
GRAIN = 0.01
#: Scores beyond this size count as this size when classes are compared.
LARGEST_SCORE = 1000.0
RESULT = "patient_id string, week_num long, risk_tier string, need double"


def week_places(caps: list[tuple[int, int]], patients: int) -> list[int]:
    """Patients per week, latest weeks first, for weekly and cumulative caps in week order.

    As many are placed as the caps allow. Filling from the end serves the most
    need, and leaves the cumulative caps of earlier weeks as free as possible.
    """
    weekly, total = [max(w, 0) for w, _ in caps], [max(c, 0) for _, c in caps]
    left = min([sum(weekly), patients, *[total[k] + sum(weekly[k + 1:]) for k in range(len(caps))]])
    places = [0] * len(caps)
    for k in range(len(caps) - 1, -1, -1):
        places[k] = min(weekly[k], left)
        left -= places[k]
    return places


def class_quotas(scores: Mapping[int, list[tuple[float, int]]], placed: Mapping[int, int], places: list[tuple[int, int]], count: int, gain: float) -> dict[int, int]:
    """How many patients of each class to take, so that ``count`` more together have the greatest need.

    A class is a number of days left to grow. ``scores`` lists its scores with
    their number, ``placed`` the patients who have a place already, ``places`` the
    days until each week and its places, and ``gain`` the need gained per day. Places of
    late weeks go to those with most days left. Each further patient then adds
    less than the one before, so taking the best next one is best in the end.
    """
    horizon = max((wait for wait, _ in places), default=0)
    late = [sum(n for wait, n in places if wait >= day) for day in range(1, horizon + 1)]
    growing = [sum(n for left, n in placed.items() if left >= day) for day in range(1, horizon + 1)]
    ordered = {left: sorted(found, reverse=True) for left, found in scores.items() if found}
    quotas, taken = dict.fromkeys(ordered, 0), dict.fromkeys(ordered, 0)
    at = dict.fromkeys(ordered, 0)

    def added(left: int) -> float:
        return ordered[left][at[left]][0] + gain * sum(growing[d] < late[d] for d in range(min(left, horizon)))

    queue = [(-added(left), left) for left in ordered]
    heapq.heapify(queue)
    while count and queue:
        _, left = heapq.heappop(queue)
        value = added(left)
        if queue and value < -queue[0][0]:
            heapq.heappush(queue, (-value, left))  # others have taken late places since
            continue
        room = [late[d] - growing[d] for d in range(min(left, horizon)) if growing[d] < late[d]]
        n = min([count, ordered[left][at[left]][1] - taken[left], *room])
        count, quotas[left], taken[left] = count - n, quotas[left] + n, taken[left] + n
        for d in range(min(left, horizon)):
            growing[d] += n
        if taken[left] == ordered[left][at[left]][1]:
            at[left], taken[left] = at[left] + 1, 0
        if at[left] < len(ordered[left]):
            heapq.heappush(queue, (-added(left), left))
    return quotas


def assign_weeks_by_need(scored: DataFrame, calendar: DataFrame, ledger: DataFrame, campaign_id: str, as_of: dt.date, rules: CampaignRules | None = None) -> DataFrame:
    """One week for each patient placed in the campaign's weeks from ``as_of`` on, with the need served there.

    The pool are eligible patients without a ledger row of the campaign. As many
    are placed as the weekly and cumulative caps allow; nobody of a lower tier is
    placed while one of a higher tier is left out. Among all such plans the sum of
    need is the greatest.

    Only the number of patients per class and rounded score reaches this process,
    a table whose size doesn't depend on the number of patients.
    """
    rules = rules or CampaignRules()
    spark = scored.sparkSession
    own = ledger.where(F.col("campaign_id") == campaign_id)
    counts = reserved_counts(own)
    reserved = counts.agg(F.coalesce(F.sum("reserved"), F.lit(0))).first()[0]
    coming = calendar.where((F.col("campaign_id") == campaign_id) & (F.col("week_start_date") >= F.lit(as_of)))
    weeks = coming.join(counts, CALENDAR_KEYS, "left").na.fill(0, ["reserved"]).orderBy("week_num").collect()
    if not weeks:
        return spark.createDataFrame([], RESULT)
    waits = [(w["week_start_date"] - as_of).days for w in weeks]
    days_left = F.greatest(F.lit(0), F.least(F.lit(max(waits)), F.lit(rules.cap_days) - F.col("days_since_pcp_visit"))).cast("int")
    pool = scored.where(F.col("is_eligible") & ~F.isnan("weighted_priority_score")).join(own.select("patient_id"), "patient_id", "left_anti")
    pool = pool.withColumn("days_left", days_left)

    score = F.greatest(F.lit(-LARGEST_SCORE), F.least(F.lit(LARGEST_SCORE), F.col("weighted_priority_score")))
    table: dict[int, dict[int, list[tuple[float, int]]]] = {}
    for tier, left, value, n in pool.groupBy("risk_tier_rank", "days_left", F.round(score / GRAIN).alias("value")).count().collect():
        table.setdefault(tier, {}).setdefault(left, []).append((value * GRAIN, n))
    size = {(tier, left): sum(n for _, n in found) for tier, classes in table.items() for left, found in classes.items()}
    places = week_places([(w["weekly_target_count"] - w["reserved"], w["cumulative_target_count"] - reserved) for w in weeks], sum(size.values()))
    quotas, placed, free = {}, {}, sum(places)
    for tier in sorted(table):
        chosen = class_quotas(table[tier], placed, list(zip(waits, places)), free, rules.w_days)
        for left, n in chosen.items():
            quotas[tier, left] = n
            placed[left] = placed.get(left, 0) + n
            free -= n

    # Those with most days left come first and get the latest weeks.
    classes, start, before = [], 0, 0
    for tier, left in sorted(size, key=lambda c: (-c[1], c[0])):
        classes.append((tier, left, start, before, quotas[tier, left]))
        start, before = start + size[tier, left], before + quotas[tier, left]
    last_first, bounds, low = sorted(zip(waits, places, weeks), key=lambda x: -x[0]), [], 0
    for wait, n, week in last_first:
        bounds.append((week["week_num"], wait, low, low + n))
        low += n
    order = [F.desc("days_left"), F.asc("risk_tier_rank"), F.desc("weighted_priority_score"), F.asc("patient_id")]
    ranked = number_rows(pool, order, start, "place")
    classes = spark.createDataFrame(classes, "risk_tier_rank long, days_left int, start long, before long, quota long")
    bounds = spark.createDataFrame(bounds, "week_num long, wait long, low long, high long")
    in_class = F.col("place") - F.col("start")
    chosen = ranked.join(F.broadcast(classes), ["risk_tier_rank", "days_left"]).where(in_class <= F.col("quota")).withColumn("place", F.col("before") + in_class)
    in_week = chosen.join(F.broadcast(bounds), (F.col("place") > F.col("low")) & (F.col("place") <= F.col("high")))
    need = priority_score(F.col("risk_score_raw"), F.col("days_since_pcp_visit") + F.col("wait"), F.col("chronic_condition_count"), F.col("no_show_count_12m"), rules)
    return in_week.select("patient_id", "week_num", "risk_tier", need.alias("need"))
