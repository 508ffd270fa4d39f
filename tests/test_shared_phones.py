"""Groups of patients behind a phone, and the distributed steps they are built on."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from reachplan.operators.graph import connected_components
from reachplan.operators.running import running
from reachplan.plans.shared_phones import phone_links, shared_phone_suppression

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2026, 9, 1)
INTAKE = "patient_id string, intake_ts timestamp, _ingested_at timestamp, risk_tier string, consent_sms boolean, do_not_contact boolean, phone_e164 string"


def record(patient, hour, phone):
    return patient, START + hour * HOUR, None, "HIGH", True, False, phone


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    while True:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def test_components_of_chains_rings_and_stars(spark):
    rng = random.Random(1)
    names = [f"n{k:03}" for k in range(300)]
    rng.shuffle(names)
    links = list(zip(names[:120], names[1:120])) + [(names[150], n) for n in names[150:220]] + [(names[230], names[231])] * 3
    links += [(names[k], names[230 + (k + 1) % 40]) for k in range(230, 260)]
    table = spark.createDataFrame(links + [(None, "x"), ("x", None)], "a string, b string")
    got = {r.node: r.root for r in connected_components(table, "a", "b").collect()}
    used = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: r for n, r in smallest_reachable(used, links).items()}
    assert connected_components(table.limit(0), "a", "b").count() == 0


def test_running_values_of_a_key_that_spans_all_ranges(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["hot"] * 9 + ["a", "b", None]), t, rng.choice([None, rng.randrange(99)])) for t in range(600)]
    table = spark.createDataFrame(rows, "k string, t int, v int")
    for inclusive in (True, False):
        so_far, want = {}, {}
        for k, t, v in rows:
            top, total = so_far.get(k, (None, 0))
            new = max([x for x in (top, v) if x is not None], default=None), total + (v or 0)
            want[t] = new if inclusive else (top, total)
            so_far[k] = new
        got = running(table, ["k"], ["t"], {"top": ("max", F.col("v")), "total": ("sum", F.col("v"))}, inclusive)
        assert {r.t: (r.top, r.total) for r in got.collect()} == want and got.columns == ["k", "t", "v", "top", "total"]


def test_links_join_exactly_those_who_overlap(spark):
    """One number is held by nearly everyone at some time, so it fills several ranges."""
    rng = random.Random(3)
    periods = []
    for k in range(400):
        start = rng.randrange(3000)
        phone = rng.choice(["+15550000001"] * 8 + ["+15550000002", "none"])
        periods.append((f"P{rng.randrange(250):03}", phone, START + start * HOUR, None if k == 7 else START + (start + rng.randrange(1, 9)) * HOUR))
    table = spark.createDataFrame(periods, "patient_id string, phone_e164 string, valid_from timestamp, valid_to timestamp")
    end = lambda p: p[3] or dt.datetime.max
    overlaps = [(a[0], b[0]) for a in periods for b in periods if a[1] == b[1] != "none" and a[2] < end(b) and b[2] < end(a)]
    patients = {p[0] for p in periods}
    links = [tuple(r) for r in phone_links(table).collect()]
    assert smallest_reachable(patients, links) == smallest_reachable(patients, overlaps)
    assert len(links) < len(periods) and len(set(smallest_reachable(patients, links).values())) > 20


def test_opt_out_covers_a_chain_but_not_a_later_holder(spark):
    one, two, three = "+15550000001", "+15550000002", "+15550000003"
    intake = [
        record("A", 0, one), record("B", 1, one), record("B", 9, two), record("C", 5, two),  # A-B by the first number, B-C by the second
        record("A", 20, three), record("D", 20, one),  # D gets A's old number at the moment A gives it up
        record("E", 0, "5550000009"), record("F", 0, "5550000009"),  # no valid number
    ]
    events = [("C", "OPT_OUT", START + 7 * HOUR), ("C", "OPT_OUT", START + 3 * HOUR), ("E", "OPT_OUT", START), ("new", "OPT_OUT", START), ("A", "SENT", START)]
    clean = spark.createDataFrame(events, "patient_id string, event_type string, event_ts timestamp")
    got = {r.patient_id: tuple(r)[1:] for r in shared_phone_suppression(spark.createDataFrame(intake * 2, INTAKE), clean).collect()}
    group = lambda own: ("A", 3, 1, own, START + 3 * HOUR)
    alone = lambda name: (name, 1, 1, True, START)
    assert got == {"A": group(False), "B": group(False), "C": group(True), "E": alone("E"), "new": alone("new")}
