"""Sends and receipts that arrive in files of any order, with stops in between."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from reachplan.sources import schemas
from reachplan.streaming import receipts as op

START = dt.datetime(2026, 10, 1)
HOUR = dt.timedelta(hours=1)


def ledger_row(dispatch, hour, status="SENT", patient="P1"):
    return dispatch, "C", 1, START + hour * HOUR, patient, "HIGH", 1.0, 1, status, None


SENDS = [
    ledger_row("in time", 0), ledger_row("at the deadline", 0), ledger_row("too late", 0), ledger_row("too early", 50), ledger_row("never", 1),
    ledger_row("not due", 90), ledger_row("suppressed", 0, "SUPPRESSED"), ledger_row(None, 0), ledger_row("never", 1), ledger_row("never", 2, patient=None),
]
RECEIPTS = [("in time", 3), ("at the deadline", 24), ("too late", 25), ("too early", 49), ("unknown", 100), ("in time", 3)]
WANT = {("too late", 0), ("too early", 50), ("never", 1), ("never", 2)}


def write(spark, rows, schema, path, order):
    for k in order:
        spark.createDataFrame([rows[k]], schema).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("seed", [0, 1])
def test_any_arrival_order_and_a_restart(spark, scratch, seed):
    rng = random.Random(seed)
    receipts = [(f"r{k}", d, START + h * HOUR, None if k % 2 else 200) for k, (d, h) in enumerate(RECEIPTS)]
    sends, answers = (rng.sample(range(len(x)), len(x)) for x in (SENDS, receipts))
    run = lambda: op.sends_without_receipt(spark, f"{scratch}/ledger", f"{scratch}/receipts", f"{scratch}/state", max_files=4)
    write(spark, SENDS, schemas.DISPATCH_LEDGER, f"{scratch}/ledger", sends[:5])
    write(spark, receipts, schemas.SEND_RECEIPTS, f"{scratch}/receipts", answers[:2])
    run().count()
    write(spark, SENDS, schemas.DISPATCH_LEDGER, f"{scratch}/ledger", sends[5:])
    write(spark, receipts, schemas.SEND_RECEIPTS, f"{scratch}/receipts", answers[2:])
    for _ in range(2):  # nothing new has arrived the second time
        got = run().collect()
        assert {(r.dispatch_id, (r.dispatch_ts - START) / HOUR) for r in got} == WANT and len(got) == len(WANT)
        assert all(r.deadline_ts - r.dispatch_ts == 24 * HOUR for r in got)
