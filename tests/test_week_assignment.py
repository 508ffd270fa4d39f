"""Weeks by need, against the best of all plans on small made-up pools."""

from __future__ import annotations

import datetime as dt
import random
from functools import lru_cache

import pytest

from builders import ledger_row, table
from reachplan.plans import week_assignment as op

FIRST = dt.date(2026, 10, 19)
SCORED = "patient_id string, risk_tier string, risk_tier_rank long, is_eligible boolean, risk_score_raw double, days_since_pcp_visit long, chronic_condition_count long, no_show_count_12m long, weighted_priority_score double"


def need(risk, days):
    return risk * 0.45 + min(days, 365) * 0.2


def best_plan(pool, caps, waits):
    """Most patients placed, then most of the higher tier, then most need, by trying everything."""

    @lru_cache(None)
    def best(k, used):
        if any(sum(used[:w + 1]) > max(c, 0) or used[w] > max(n, 0) for w, (n, c) in enumerate(caps)):
            return None
        if k == len(pool):
            return 0, 0, 0.0
        tier, risk, days = pool[k]
        options = [best(k + 1, used)]
        for w, wait in enumerate(waits):
            rest = best(k + 1, tuple(u + (w == v) for v, u in enumerate(used)))
            options.append(rest and (rest[0] + 1, rest[1] + (tier == 1), rest[2] + need(risk, days + wait)))
        return max(o for o in options if o)

    return best(0, (0,) * len(waits))


def random_pool(rng, size):
    return [(rng.choice([1, 2, 2]), rng.randrange(60, 75) / 1.0, rng.choice([400, rng.randrange(335, 366), 100])) for _ in range(size)]


@pytest.mark.parametrize("seed", range(60))
def test_quotas_serve_the_greatest_need(seed):
    rng = random.Random(seed)
    pool, waits = random_pool(rng, 8), [0, 7, 14]
    caps = [(rng.randrange(-1, 4), rng.randrange(-1, 8)) for _ in waits]
    places = op.week_places(caps, len(pool))
    placed, total, quotas = {}, 0.0, []
    for tier in (1, 2):
        classes = {}
        for t, risk, days in pool:
            if t == tier:
                classes.setdefault(max(0, min(14, 365 - days)), []).append((need(risk, days), 1))
        chosen = op.class_quotas(classes, placed, list(zip(waits, places)), sum(places) - sum(placed.values()), 0.2)
        for left, n in chosen.items():
            placed[left] = placed.get(left, 0) + n
            total += sum(sorted((s for s, _ in classes[left]), reverse=True)[:n])
        quotas.append(sum(chosen.values()))
    late_first = sorted((w for w, n in zip(waits, places) for _ in range(n)), reverse=True)
    most_left = sorted((left for left, n in placed.items() for _ in range(n)), reverse=True)
    total += 0.2 * sum(map(min, late_first, most_left))
    count, high_tier, most = best_plan(tuple(pool), tuple(caps), tuple(waits))
    assert (sum(quotas), quotas[0], total) == (count, high_tier, pytest.approx(most))


@pytest.mark.parametrize("seed", [1, 2])
def test_plan_keeps_all_caps_and_reaches_the_best_total(spark, seed):
    rng = random.Random(seed)
    pool, waits, caps = random_pool(rng, 9), [0, 7, 14], [(3, 9), (2, 9), (3, 8)]
    row = lambda name, tier, risk, days, ok=True: (name, "VIP" if tier == 1 else "HIGH", tier, ok, float(risk), days, 0, 0, need(risk, days))
    scored = [row(f"P{k}", *p) for k, p in enumerate(pool)] + [row("no", 1, 99, 1, False), row("has a row", 1, 99, 1), row("nan", 1, float("nan"), 1)]
    weeks = [dict(campaign_id="C", week_num=k, week_start_date=FIRST + dt.timedelta(7 * (k - 2)), weekly_target_count=n, cumulative_target_count=c) for k, (n, c) in enumerate([(5, 5), *[(n + 1, c + 3) for n, c in caps]], 1)]
    ledger = [ledger_row(f"L{k}", k, "SENT", campaign="C") for k in (2, 3, 4)] + [ledger_row("has a row", 2, "SUPPRESSED", campaign="C")]
    got = op.assign_weeks_by_need(spark.createDataFrame(scored, SCORED), table(spark, "campaign_weeks", weeks), table(spark, "dispatch_ledger", ledger), "C", FIRST).collect()
    count, high_tier, most = best_plan(tuple(pool), tuple(caps), tuple(waits))
    assert len({r.patient_id for r in got}) == len(got) == count and sum(r.risk_tier == "VIP" for r in got) == high_tier
    assert sum(r.need for r in got) == pytest.approx(most)
    used = [sum(r.week_num == w for r in got) for w in (2, 3, 4)]
    assert all(u <= n and sum(used[:k + 1]) <= c for k, (u, (n, c)) in enumerate(zip(used, caps)))
    for r in got:
        _, risk, days = pool[int(r.patient_id[1:])]
        assert r.need == pytest.approx(need(risk, days + waits[r.week_num - 2]))


def test_no_room_and_no_weeks(spark):
    scored = spark.createDataFrame([("a", "VIP", 1, True, 50.0, 10, 0, 0, 24.5)], SCORED)
    week = dict(campaign_id="C", week_num=1, week_start_date=FIRST, weekly_target_count=0, cumulative_target_count=5)
    plan = lambda weeks: op.assign_weeks_by_need(scored, table(spark, "campaign_weeks", weeks), table(spark, "dispatch_ledger", []), "C", FIRST).count()
    assert plan([week]) == plan([]) == 0 and plan([week | {"weekly_target_count": 1}]) == 1
