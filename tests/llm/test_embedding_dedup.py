from __future__ import annotations

import math

import numpy as np
import pytest

from reachplan.llm import embedding_dedup as op
from rows import groups


@pytest.mark.parametrize("block", [2048, 40])
def test_links_equal_brute_force(spark, block):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 12))
    rows = [v for b in base for v in (b, b, 3 * b, b + 0.1 * rng.normal(size=12), b + 0.3 * rng.normal(size=12))]
    rows = [list(map(float, v)) for v in rows]
    rows += [None, [], [0.0] * 12, [1.0] * 11 + [None], [1.0] * 11 + [math.nan], [math.inf] + [1.0] * 11, [1.0, 2.0], [2.0, 4.0], [1e300, 2e300], [-1.0, 0.0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, node int")
    good = {i: np.array(v) / max(map(abs, v)) for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)}
    cosine = lambda a, b: a @ b / math.sqrt((a @ a) * (b @ b))
    links = [(i, j) for i in good for j in good if i < j and len(good[i]) == len(good[j]) and cosine(good[i], good[j]) >= 0.95]
    least = groups(range(len(rows)), links)
    degree = [sum(i in pair for pair in links) for i in range(len(rows))]
    got = {r[0]: tuple(r)[1:] for r in op.near_duplicate_vectors(table, block=block, centres=16).collect()}
    assert got == {i: (degree[i], least[i], least[i] == i) for i in range(len(rows))}
    assert 60 < len(links) and max(degree) > 2


def test_blocks_are_not_written_again_for_every_meeting(spark, monkeypatch):
    written = {}

    def write_once(df, name):
        written[name] = df._jdf.queryExecution().executedPlan().toString()
        return keep(df, name)

    keep = op.write_once
    monkeypatch.setattr(op, "write_once", write_once)
    rng = np.random.default_rng(1)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(120, 4)))], "vec_id long, embedding array<float>")
    assert op.near_duplicate_vectors(table, block=10, centres=4).count() == 120
    assert "CartesianProduct" in written["vector-links"] and "hashpartitioning" not in written["vector-links"]


def test_no_vectors(spark):
    assert op.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert op.near_duplicate_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).first()[1:] == (0, 1, True)
