"""Properties of weekly selection over random small inputs (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import calendar_rows, event_row, intake_row, ledger_row, table
from reachplan.plans import gold, silver

AS_OF = dt.date(2026, 10, 5)
RUN = dt.datetime(2026, 10, 5, 8)

patients = st.lists(
    st.tuples(
        st.sampled_from(["VIP", "HIGH", "high", "LOW", None]),
        st.one_of(st.none(), st.floats(min_value=0, max_value=100), st.just(float("nan"))),
        st.sampled_from([True, False, None]),
        st.sampled_from([False, True]),
        st.sampled_from([None, "OPT_OUT", "SCHEDULED", "SENT"]),
        st.sampled_from([None, "PLANNED", "SENT", "FAILED", "DISPLACED", "SUPPRESSED"]),
    ),
    min_size=1,
    max_size=25,
)


def _inputs(spark, spec):
    intake, events, ledger = [], [], []
    for i, (tier, risk, consent, dnc, event, status) in enumerate(spec):
        pid = f"P{i:03d}"
        intake.append(dict(intake_row(pid, tier=tier, consent=consent, dnc=dnc), risk_score_raw=risk))
        if event:
            events.append(event_row(f"e{i}", pid, event))
        if status:
            ledger.append(ledger_row(pid, 1 + i % 2, status, rank=i))
    return (table(spark, "patient_intake", intake), table(spark, "outreach_outcomes_raw", events),
            table(spark, "dispatch_ledger", ledger))


def _candidates(spark, intake, events, ledger, cal, week):
    u = silver.patient_universe(intake, table(spark, "vip_arrivals", []), silver.silver_outcomes(events), AS_OF)
    return gold.dispatch_candidates(silver.priority_scored(u, RUN), cal, ledger, "C1", week, RUN)


def _rows(df):
    return sorted(
        (tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()), key=str
    )


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(spec=patients, weekly=st.integers(min_value=0, max_value=6), week=st.integers(min_value=1, max_value=3))
def test_selection_properties(spark, spec, weekly, week):
    intake, events, ledger = _inputs(spark, spec)
    cal = table(spark, "campaign_weeks", calendar_rows(weekly=weekly, weeks=3))
    cand = _candidates(spark, intake, events, ledger, cal, week)
    rows = cand.collect()
    new_ledger = gold.append_new_dispatches(ledger, cand)
    reserved = new_ledger.filter(F.col("send_status").isin("PLANNED", "SENT"))
    before_week = ledger.filter((F.col("week_num") == week) & F.col("send_status").isin("PLANNED", "SENT")).count()
    after_week = reserved.filter(F.col("week_num") == week).count()
    assert after_week <= max(weekly, before_week)
    assert reserved.count() <= max(weekly * week, ledger.filter(F.col("send_status").isin("PLANNED", "SENT")).count()) \
        or len(rows) == 0
    assert len({r["patient_id"] for r in rows}) == len(rows)
    blocked = {f"P{i:03d}" for i, s in enumerate(spec) if s[4] in ("OPT_OUT", "SCHEDULED")}
    assert not blocked & {r["patient_id"] for r in rows}
    again = gold.append_new_dispatches(new_ledger, _candidates(spark, intake, events, new_ledger, cal, week))
    assert again.count() == new_ledger.count()
    shuffled = _candidates(spark, intake.repartition(3).orderBy(F.rand(1)), events.repartition(2), ledger, cal, week)
    assert _rows(shuffled) == _rows(cand)
