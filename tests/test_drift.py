"""Shifted deliveries, against the exact distance between their values."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from builders import intake_row, table
from reachplan.plans import drift as op


def exact(new, old):
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    return max(abs(share(new, x) - share(old, x)) for x in {*new, *old})


def test_distances_and_flags(spark):
    rng = random.Random(6)
    rows, values = [], {}
    for b in range(6):
        shift = 30 if b == 4 else 0
        for k in range(900 if b else 3000):
            visit = dt.date(2026, 1, 1) + dt.timedelta(rng.randrange(300))
            row = dict(risk=rng.choice([rng.gauss(50 + shift, 15), math.nan, None]), chronic=min(rng.randrange(6), 3), no_shows=None if b == 2 else k % 4, visit=str(visit))
            rows.append(intake_row(f"P{k}", at=f"2026-10-0{b + 1} 08:00", intake_batch_id=f"B{9 - b}", **row))
            for c, v in zip(op.COLUMNS, (row["risk"], visit.toordinal(), row["chronic"], row["no_shows"])):
                known = values.setdefault((b, c), [])
                if v is not None and v == v:
                    known.append(v)
    rows += [intake_row("x", intake_batch_id=None), intake_row("y", intake_batch_id="B5 ", at="2026-10-09 08:00", risk=None)]
    got = {(r.intake_batch_id, r.column_name): r for r in op.feed_drift(op.delivery_summaries(table(spark, "patient_intake", rows))).collect()}
    assert len(got) == 7 * 4
    for (b, c), new in values.items():
        r, old = got[f"B{9 - b}", c], [v for e in range(b) for v in values[e, c]]
        assert (r.row_count, r.missing) == ((900 if b else 3000), (900 if b else 3000) - len(new))
        if new and old:
            assert r.distance == pytest.approx(exact(new, old), abs=0.015)
            assert r.shifted == (r.distance > 0.02 + 1.63 * math.sqrt(1 / len(new) + 1 / len(old)))
        else:
            assert r.distance is None and r.shifted is False
    assert {k for k, r in got.items() if r.shifted and k[1] == "risk_score_raw"} == {("B5", "risk_score_raw")}
    assert got["B5 ", "risk_score_raw"].distance is None


def test_no_deliveries(spark):
    assert op.feed_drift(op.delivery_summaries(table(spark, "patient_intake", []))).count() == 0
