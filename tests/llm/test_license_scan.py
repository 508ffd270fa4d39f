from __future__ import annotations

import random

import pytest

from reachplan.llm import license_scan as op
from reachplan.llm.license_texts import TEMPLATES
from reachplan.llm.phrase_index import words_of
from rows import docs, prose

MIT = TEMPLATES[1][1]


def spans(spark, texts, **kw):
    return [r.spans for r in op.scan_licenses(docs(spark, texts), **kw).orderBy("doc_id").collect()]


@pytest.mark.parametrize("seed", range(30))
def test_phrases_stand_where_a_plain_search_finds_them(seed):
    rng = random.Random(seed)
    make = lambda n: [rng.choice("abc").encode() for _ in range(n)]
    phrases = {b" ".join(make(rng.randint(1, 5))).decode(): str(k) for k in range(6)}
    words = make(200)
    got, _ = op.Scanner(phrases, [("t", "a b c a b a c c")], 3, 0.9, 4).scan(words)
    want = [(label, i) for p, label in phrases.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.encode().split()]
    assert sorted((s[0], s[2]) for s in got if s[1]) == sorted(want)


@pytest.mark.parametrize("seed", range(30))
def test_the_longest_shared_run_is_never_missed(seed):
    rng = random.Random(seed)
    texts = [[rng.choice("abcd") for _ in range(rng.randint(3, 12))] for _ in range(4)]
    words = [rng.choice("abcde") for _ in range(60)]
    scanner = op.Scanner({}, [(str(k), " ".join(t)) for k, t in enumerate(texts)], 2, 0.0, 0)
    spans, _ = scanner.scan([w.encode() for w in words])
    for k, text in enumerate(texts):
        runs = {tuple(words[i:i + n]) for n in range(2, 13) for i in range(61 - n)}
        longest = max((n for n in range(2, len(text) + 1) for j in range(len(text) - n + 1) if tuple(text[j:j + n]) in runs), default=0)
        share = max((s[4] for s in spans if s[0] == str(k)), default=0)
        assert share >= longest / len(text) and bool(share) == bool(longest)


def test_changed_and_cut_texts_are_found_with_their_span(spark):
    words = MIT.split()
    changed = [w if k % 17 else "changed" for k, w in enumerate(words)]
    texts = [prose(1, 50) + " " + " ".join(changed) + " " + prose(2, 30), " ".join(words[:30]), prose(3, 400), " ".join(reversed(words))]
    found = spans(spark, texts)
    (span,) = [s for s in found[0] if s.label == "mit"]
    assert not span.is_phrase and 0.8 < span.share < 1 and 50 <= span.first <= 53
    assert span.last == pytest.approx(50 + len(words_of(MIT.encode())), abs=4)
    assert found[1:] == [[], [], []]


def test_repeated_notices_each_have_a_span(spark):
    line = "Released under the MIT License."
    (found,) = spans(spark, [f"{line}\n{line}\nIt is all rights reserved. Licensed under CC BY-NC 4.0"])
    assert [(s.label, s.first) for s in found] == [("mit", 0), ("mit", 5), ("reserved", 12), ("cc-by-nc-4.0", 15), ("cc-by", 17)]


def test_odd_rows(spark):
    table = docs(spark, [None, "", "...", "ALL Rights\nreserved", "x " * 300_000 + "cc by"]).selectExpr("*", "1 as spans", "2 as label")
    got = op.scan_licenses(table.union(table)).orderBy("doc_id").collect()
    assert [(r.n_words, len(r.spans), r.best_share) for r in got[::2]] == [(0, 0, 0.0)] * 3 + [(3, 1, 1.0), (300_002, 1, 1.0)]
    assert got[::2] == got[1::2]
    assert op.scan_licenses(table.limit(0)).count() == 0
    assert op.scan_licenses(table.selectExpr("null as doc_id", "text")).count() == 5
