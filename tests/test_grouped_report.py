"""Groups of at least k patients whose ranges never overlap and can't be cut further."""

from __future__ import annotations

import random

import pytest

from reachplan.plans import grouped_report as op

UNIVERSE = "patient_id string, days_since_pcp_visit long, chronic_condition_count long, no_show_count_12m long, is_eligible boolean, has_opted_out boolean, already_scheduled boolean"


def patients(count, seed=1):
    rng = random.Random(seed)
    days = lambda: rng.choice([46000, rng.randrange(-30, 700), int(rng.expovariate(0.02))])
    return [(f"P{k}", days(), rng.choice([None, *range(7)]), rng.choice([0, 0, 1, 2, 9]), rng.choice([True, False, None]), k % 7 == 0, k % 5 == 0) for k in range(count)]


@pytest.mark.parametrize("local", [50_000, 80])
def test_rules_of_the_grouping(spark, monkeypatch, local):
    monkeypatch.setattr(op, "LARGEST_LOCAL", local)
    rows = patients(900)
    report = op.grouped_report(spark.createDataFrame(rows, UNIVERSE)).collect()
    points = [(d, c or 0, n) for _, d, c, n, *_ in rows]
    groups = [[k for k, p in enumerate(points) if all(g[2 * i] <= p[i] <= g[2 * i + 1] for i in range(3))] for g in report]
    assert sorted(k for g in groups for k in g) == list(range(900))  # everybody lies within exactly one group's ranges
    assert len(report) > 30
    for g, members in zip(report, groups):
        assert g.patients == len(members) >= 11
        assert (g.eligible, g.opted_out, g.scheduled) == tuple(sum(bool(rows[k][4 + i]) for k in members) for i in range(3))
        for i in range(3):
            values = sorted(points[k][i] for k in members)
            assert (values[0], values[-1]) == (g[2 * i], g[2 * i + 1])
            assert not any(a < b and 11 <= k <= len(values) - 11 for k, (a, b) in enumerate(zip(values, values[1:]), 1))


def test_few_patients_give_no_rows(spark):
    count = lambda n: op.grouped_report(spark.createDataFrame(patients(n), UNIVERSE)).count()
    assert (count(0), count(10), count(11)) == (0, 0, 1)
