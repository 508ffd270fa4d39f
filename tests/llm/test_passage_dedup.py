from __future__ import annotations

import random

import numpy as np

from reachplan.llm import passage_dedup as op
from rows import docs, prose


def test_planted_passages_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(6)
    passages = [prose(500 + k, 90) for k in range(8)]
    texts, planted = [None, "", "a b", " ".join(["the"] * 300)], {}
    for k in range(40):
        words = passages[k % 8].split()
        if k >= 24:
            words[rng.randrange(20, 70)] = "edited"
        before = rng.randrange(3, 80)
        planted[len(texts)] = (before, k)
        texts.append(f"{prose(k, before)} {' '.join(words)} {prose(100 + k, 60)}")
        texts.append(prose(200 + k, 120) + "\nA line that many pages have at their end.")
    rows = op.repeated_passages(docs(spark, texts)).collect()
    assert {r.doc_id for r in rows} == set(planted)
    for doc, (before, k) in planted.items():
        own = [r for r in rows if r.doc_id == doc]
        covered = {w for r in own for w in range(r.first, r.first + r.n_words)}
        # A near paragraph may hold a word or two beyond the passage.
        assert covered <= set(range(before - 3, before + 93)) and len(covered) >= (25 if k >= 24 else 40)
        assert all(r.removed == (r.doc_id != r.source_doc_id) for r in own)
        assert k >= 8 or not any(r.removed for r in own)
        assert k < 8 or any(r.removed for r in own)
    assert op.repeated_passages(docs(spark, [])).count() == 0


def test_cuts_depend_on_near_words_only():
    rng = np.random.default_rng(0)
    same = rng.integers(0, 2**32, 200, dtype=np.uint64)
    a, b = (np.concatenate([rng.integers(0, 2**32, n, dtype=np.uint64), same]) for n in (37, 90))
    inside = lambda x, n: {int(c) - n for c in op.cuts(x) if c - n > op.RADIUS}
    assert inside(a, 37) == inside(b, 90) and len(inside(a, 37)) > 5
    assert min(np.diff(op.cuts(a))) > op.RADIUS


def test_rows_are_picked_before_they_are_shuffled(spark):
    rows = spark.range(-5000, 5000).withColumnRenamed("id", "key")
    wanted = rows.where("key % 50 = 0")
    found = op.picked(rows, wanted, "key")
    kept = {r.key for r in found.collect()}
    assert kept >= {r.key for r in wanted.collect()} and len(kept) < 220
    assert found.columns == ["key"] and op.picked(rows, wanted.limit(0), "key").count() == 0


def test_only_paragraphs_asked_for_leave_their_texts(spark, monkeypatch):
    table = docs(spark, [prose(k, 60) for k in range(300)])
    left, pick = [], op.picked
    monkeypatch.setattr(op, "picked", lambda *a: left.append(pick(*a)) or left[-1])
    name = int(op.paragraphs(prose(7, 60).encode())[3].astype(np.int64)[0])
    wanted = spark.createDataFrame([(7, name)], "doc_id long, paragraph long")
    assert [r.paragraph for r in op._shingle_sets(table, wanted).collect()] == [name]
    assert [r.doc_id for r in left[0].collect()] == [7]
    assert [(r.doc_id, r.paragraph) for r in left[1].collect()] == [(7, name)]
