"""Steady periods of delivery failures, against all possible splits."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from reachplan.plans import break_points as op


def plain_split(n, f):
    def fit(a, b):
        total, failed = sum(n[a:b]), sum(f[a:b])
        return sum(x * math.log(x / total) for x in (failed, total - failed) if x)

    splits = [(0, *cuts) for size in range(len(n)) for cuts in itertools.combinations(range(1, len(n)), size)]
    value = {s: sum(fit(a, b) for a, b in zip(s, (*s[1:], len(n)))) - (len(s) - 1) * math.log(len(n)) for s in splits}
    top = max(value.values())
    return list(min((s for s in splits if value[s] >= top - 1e-9), key=lambda s: (len(s), s)))


@pytest.mark.parametrize("seed", range(40))
def test_best_split_among_all(seed):
    rng = random.Random(seed)
    days = rng.randint(1, 10)
    rates = [rng.choice([0, 0.1, 0.5, 1]) if k % 3 == 0 else None for k in range(days)]
    rate, n, f = 0, [], []
    for r in rates:
        rate = rate if r is None else r
        n.append(rng.randint(1, 12))
        f.append(round(rate * n[-1]))
    assert op.split_days(np.array(n), np.array(f)) == plain_split(n, f)


def test_symmetric_days_break_early():
    n, f = np.array([50] * 5), np.array([50, 0, 25, 0, 50])
    assert op.split_days(n, f) == plain_split(n.tolist(), f.tolist())


def test_periods_of_a_campaign_whose_vendor_failed_for_a_week(spark):
    start = dt.datetime(2026, 10, 1)
    rows = [(c, "UNDELIVERABLE" if k % 10 < (6 if 7 <= day < 14 else 1) else "DELIVERED", start + dt.timedelta(day)) for c in ("A", None) for day in range(21) if day != 10 for k in range(30)]
    rows += [("A", "SENT", start + dt.timedelta(40))]
    got = op.delivery_break_points(spark.createDataFrame(rows, "campaign_id string, event_type string, event_ts timestamp")).collect()
    day = lambda k: (start + dt.timedelta(k)).date()
    want = [(day(0), day(6), 210, 21, 0.1), (day(7), day(13), 180, 108, 0.6), (day(14), day(20), 210, 21, 0.1)]
    for campaign in ("A", None):
        assert sorted(tuple(r)[1:] for r in got if r.campaign_id == campaign) == want
