from __future__ import annotations

import math

import numpy as np
import pytest

from reachplan.llm import vector_codes as op

SCHEMA = "vec_id long, embedding array<float>, label int, row string, part int"


def plain(vectors: dict[int, np.ndarray], entries: int, rounds: int = 4):
    """Codes, errors and codebooks by comparing every part with every entry."""
    ids = sorted(vectors)
    ints = np.array([[math.floor(1024 * float(x)) for x in vectors[i]] for i in ids])
    codes, errors, books = [], 0, []
    for part in np.split(ints, 4, axis=1):
        book = part[:entries].copy()
        nearest = lambda: ((part[:, None] - book[None]) ** 2).sum(2)
        for _ in range(rounds):
            chosen = nearest().argmin(1)
            for k in set(chosen):
                book[k] = part[chosen == k].sum(0) // (chosen == k).sum()
        codes.append(nearest().argmin(1))
        errors = errors + nearest().min(1)
        books.append(book)
    return {i: (tuple(c), e) for i, c, e in zip(ids, np.array(codes).T.tolist(), errors.tolist())}, books


@pytest.mark.parametrize(("entries", "block"), [(8, 16), (300, 128)])
def test_equals_plain_computation(spark, entries, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 12)) / 3
    vectors = {i: (centres[i % 9] + rng.normal(size=12) / 50).astype(np.float32) for i in range(250)}
    vectors |= {i: np.round(vectors[i % 4] * 4) / 4 for i in range(250, 420)}  # ties and many copies
    rows = [(i, list(map(float, v)), i % 3 or None, "x", 1) for i, v in vectors.items()]
    rows += [(-1, None, 1, None, 1), (-2, [0.1] * 11 + [None], 1, "", 1), (-3, [math.nan] * 12, 1, "", 1), (-4, [math.inf] * 12, None, "", 1), (-5, [], 1, "", 1)]
    got = op.compress(spark.createDataFrame(rows, SCHEMA).repartition(7), entries=entries, block=block)
    codes, books = plain(vectors, entries)
    assert {r.vec_id: (tuple(r.codes), r.error) for r in got.codes.collect()} == codes
    assert got.codes.count() == len(vectors)
    assert all(np.array_equal(a, b) for a, b in zip(got.codebooks, books))


def test_repeated_rows_and_missing_ids_keep_their_rows(spark):
    rows = [(1, [0.5] * 4, 1, "", 1)] * 3 + [(1, [0.25] * 4, 1, "", 1), (None, [1.0] * 4, None, "", 1), (2, [1.0] * 8, 1, "", 1)]
    got = op.compress(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.vec_id or 0, r.error) for r in got.codes.collect()) == [(0, 0), (1, 0), (1, 0), (1, 0), (1, 0)]
    assert [len(b) for b in got.codebooks] == [5] * 4


def test_no_vectors_and_too_large_ones(spark):
    assert op.compress(spark.createDataFrame([], SCHEMA)).codes.count() == 0
    with pytest.raises(Exception, match="scale the vectors"):
        op.compress(spark.createDataFrame([(1, [1e9] * 4, 1, "", 1)], SCHEMA))


def test_far_apart_integers_are_measured_exactly():
    points, entries = np.array([[2**26, -(2**26) + 1]]), np.array([[-(2**26), 2**26], [2**26 - 3, 5]])
    assert op.squared_distances(points, entries).tolist() == [[2**54 + (2**27 - 1) ** 2, 9 + (2**26 + 4) ** 2]]


def test_curve_visits_every_cell_in_single_steps():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = sorted(range(512), key=op.hilbert_places(grid, bits=3).__getitem__)
    steps = np.abs(np.diff(grid[order], axis=0)).sum(1)
    assert len(set(op.hilbert_places(grid, bits=3))) == 512 and set(steps.tolist()) == {1}
