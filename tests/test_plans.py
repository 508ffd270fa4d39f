"""Plan shape: no Python evaluation in the batch jobs, and no single-task step in large-table queries."""

from __future__ import annotations

import os

import pytest

from reachplan import jobs
from reachplan.plans import silver
from reachplan.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LARGE_TABLE_QUERIES = [
    jobs.clean_events, jobs.universe, jobs.scored, jobs.outreach_report_daily, jobs.deliverability_report,
    jobs.approx_patients_reached, jobs.dq_intake_duplicates, jobs.dq_outcome_duplicates, jobs.union_patient_feeds,
    jobs.patient_contact_history,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LARGE_TABLE_QUERIES, ids=lambda j: j.__name__)
def test_large_table_queries_have_no_single_partition_step(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "SinglePartition" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_universe_shuffles_once_on_patient(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    u = silver.patient_universe(read_table(spark, folder, "patient_intake"), read_table(spark, folder, "vip_arrivals"),
                                silver.silver_outcomes(read_table(spark, folder, "outreach_outcomes_raw")),
                                jobs.DEFAULT.as_of)
    plan = _plan(u)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert sum("patient_id" in line for line in exchanges) == 1


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.dq_intake_missing_keys(spark, os.path.join(data_root, "sf0.001")))
    assert "payload_json" not in plan and "phone_e164" not in plan
