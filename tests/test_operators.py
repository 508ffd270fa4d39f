"""Relational operators against brute-force answers computed in plain Python."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachplan.functions.columns import priority_order
from reachplan.operators import relational
from reachplan.operators.checks import duplicate_keys, tag_violations

SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("risk_tier_rank", T.LongType()),
    T.StructField("weighted_priority_score", T.DoubleType()),
])


def _rows(n, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        score = rnd.choice([float("nan"), None, round(rnd.uniform(-5, 120), 2), 50.0])
        out.append((f"P{i:05d}", rnd.choice([1, 2, 9]), score))
    return out


def _brute_order(rows):
    def key(r):
        s = r[2]
        nan = s is not None and math.isnan(s)
        return (r[1], nan, s is None, -(s if s is not None and not nan else 0.0), r[0])
    return [r[0] for r in sorted(rows, key=key)]


def test_global_rank_equals_sorted_order(spark):
    rows = _rows(3000)
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    ranked = relational.global_rank(df, priority_order(), rank_col="r", num_partitions=5)
    got = [r["patient_id"] for r in ranked.orderBy("r").collect()]
    assert got == _brute_order(rows)
    assert sorted(r["r"] for r in ranked.collect()) == list(range(1, 3001))


def test_top_k_both_paths_agree(spark, monkeypatch):
    rows = _rows(2000, seed=3)
    df = spark.createDataFrame(rows, SCHEMA)
    want = _brute_order(rows)[:150]
    small = [r["patient_id"] for r in relational.top_k(df, priority_order(), 150, "r").orderBy("r").collect()]
    monkeypatch.setattr(relational, "TOP_K_MAX_ROWS", 10)
    large = [r["patient_id"] for r in relational.top_k(df, priority_order(), 150, "r").orderBy("r").collect()]
    assert small == want and large == want
    assert relational.top_k(df, priority_order(), 0, "r").count() == 0


def test_upsert_replaces_matches_and_keeps_the_rest(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "k string, v int")
    source = spark.createDataFrame([("b", 9), ("c", 7)], "k string, v int")
    got = sorted(map(tuple, relational.upsert(target, source, ["k"]).collect()))
    assert got == [("a", 1), ("b", 9), ("c", 7)]
    again = sorted(map(tuple, relational.upsert(relational.upsert(target, source, ["k"]), source, ["k"]).collect()))
    assert again == got


def test_latest_per_key_null_landing_time_is_oldest(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", 5, 2), ("j", None, 3)], "key string, t int, v int")
    got = relational.latest_per_key(df, ["key"], [F.col("t").desc_nulls_last()])
    assert sorted((r["key"], r["v"]) for r in got.collect()) == [("j", 3), ("k", 2)]


def test_duplicate_keys_group_nulls_together(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "x"), (None, None), (None, None)], "p string, s string")
    got = sorted(((r["p"] or ""), (r["s"] or ""), r["dup_count"]) for r in duplicate_keys(df, ["p", "s"]).collect())
    assert got == [("", "", 2), ("a", "", 2)]


def test_tag_violations_lists_rules_in_order(spark):
    df = spark.createDataFrame([(None, None), ("x", None), ("x", "y")], "a string, b string")
    tagged = tag_violations(df, [("NO_A", F.col("a").isNull()), ("NO_B", F.col("b").isNull())])
    got = [(r["violations"], r["is_valid"]) for r in tagged.collect()]
    assert got == [(["NO_A", "NO_B"], False), (["NO_B"], False), ([], True)]


def test_null_keys_never_match_and_are_kept(spark):
    target = spark.createDataFrame([(None, 1), ("a", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame([(None, 9), ("a", 8)], "k string, v int")
    got = sorted(map(tuple, relational.upsert(target, source, ["k"]).collect()), key=str)
    assert got == sorted([(None, 1), (None, 3), (None, 9), ("a", 8)], key=str)
    new = relational.guarded_insert(target, source, ["k"]).collect()
    assert [tuple(r) for r in new] == [(None, 9)]
