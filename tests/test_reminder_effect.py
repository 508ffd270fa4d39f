"""The effect of a text, on made-up patients whose true effect is known."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from builders import event_row, intake_row, table
from reachplan.plans import reminder_effect as op
from reachplan.plans.silver import silver_outcomes


def plain_fit(x, texted, counts):
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        b = b + np.linalg.pinv((x * (counts * p * (1 - p))[:, None]).T @ x) @ (x.T @ (counts * (texted - p)))
    return 1 / (1 + np.exp(-x @ b))


def plain_effect(x, texted, booked, counts):
    p = plain_fit(x, texted, counts)
    share = lambda w: (w * booked).sum() / w.sum()
    return share(counts * texted / p) - share(counts * (1 - texted) / (1 - p))


@pytest.fixture(scope="module")
def study(spark):
    """Risky patients are texted more often and book less; a text adds a fifth to the share booked."""
    rng = np.random.default_rng(8)
    intake, events = [], []
    for k in range(1500):
        risk, tier = rng.random() * 100, rng.choice(["VIP", "high", "LOW", None])
        texted = rng.random() < 0.2 + 0.5 * risk / 100
        booked = rng.random() < 0.55 - 0.4 * risk / 100 + 0.2 * texted
        intake.append(intake_row(f"P{k}", tier=tier, risk=risk, visit="2026-01-01" if k % 3 else None, chronic=k % 5, no_shows=None, at="2026-10-01 08:00"))
        events += [event_row(f"s{k}", f"P{k}", "SENT", at="2026-10-06 10:00")] * texted + [event_row(f"b{k}", f"P{k}", "SCHEDULED", at="2026-11-08 23:00")] * booked
    intake += [intake_row("late", at="2026-10-05 00:00"), intake_row("opted out"), intake_row("P0", risk=float("nan"), at="2026-10-02 08:00")]
    events += [event_row("o", "opted out", "OPT_OUT", at="2026-10-11 23:00"), event_row("x", "P1", "SCHEDULED", at="2026-11-09 00:00")]
    return table(spark, "patient_intake", intake), silver_outcomes(table(spark, "outreach_outcomes_raw", events))


def test_effect_and_interval_equal_a_plain_refit(spark, study):
    got = op.reminder_effect(*study, redraws=600).first()
    rows = op.study_patients(*study, dt.date(2026, 10, 5)).toPandas()
    x, texted, booked = rows[op.FEATURES].to_numpy(), rows["texted"].to_numpy(), rows["booked"].to_numpy()
    assert (got.patients, got.texted) == (1500, int(texted.sum()))
    assert got.raw_difference == pytest.approx(booked[texted == 1].mean() - booked[texted == 0].mean())
    assert got.effect == pytest.approx(plain_effect(x, texted, booked, np.ones(1500)), abs=1e-7)
    rng = np.random.default_rng(0)
    redrawn = [plain_effect(x, texted, booked, np.bincount(rng.integers(0, 1500, 1500), minlength=1500)) for _ in range(600)]
    low, high = np.quantile(redrawn, [0.025, 0.975])
    assert (got.ci_low, got.ci_high) == pytest.approx((low, high), abs=0.15 * (high - low))
    assert got.ci_low < 0.2 < got.ci_high and got.raw_difference < 0.15


def test_draws_are_repeatable_and_poisson():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 4000)
    counts = op.draws(keys, 50)
    assert (counts[:, 0] == 1).all() and np.array_equal(counts[7:9], op.draws(keys[7:9], 50))
    assert counts[:, 1:].mean() == pytest.approx(1, abs=0.01) and counts[:, 1:].var() == pytest.approx(1, abs=0.02)
    assert abs(np.corrcoef(counts[:, 1], counts[:, 2])[0, 1]) < 0.06


def test_no_finite_fit_and_nobody_texted(spark):
    """Here exactly the riskier half is texted."""
    intake = table(spark, "patient_intake", [intake_row(f"P{k}", risk=float(k)) for k in range(20)])
    events = lambda n: silver_outcomes(table(spark, "outreach_outcomes_raw", [event_row(f"e{k}", f"P{k}", "SENT", at="2026-10-07 10:00") for k in range(20 - n, 20)]))
    assert tuple(op.reminder_effect(intake, events(10), redraws=5).first()) == (20, 10, 0.0, None, None, None)
    assert tuple(op.reminder_effect(intake, events(0), redraws=5).first()) == (20, 0, None, None, None, None)
    assert tuple(op.reminder_effect(intake.limit(0), events(0), redraws=5).first()) == (0, 0, None, None, None, None)
