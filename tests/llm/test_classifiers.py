from __future__ import annotations

import itertools
import math
import random

import numpy as np

from reachplan.llm import language, quality, toxicity
from reachplan.llm.tokens import tokenizer_file
from rows import DOCS, docs, prose

ENGLISH = "the river was calm and they walked along with some friends before night came over these hills".split()
FRENCH = "la rivière était calme et ils marchaient avec des amis avant que nuit tombe sur les collines".split()


def say(words, seed, n=40):
    return " ".join(random.Random(seed).choices(words, k=n))


def test_forward_pass_sums_all_segmentations():
    pieces = {"▁": (0.1, 0.2), "▁a": (0.2, 0.1), "a": (0.1, 0.1), "b": (0.3, 0.2), "ab": (0.05, 0.3), "▁ab": (0.01, 0.02), "ba": (0.2, 0.01)}
    model, text = language.LanguageModel(["x", "y"], pieces), "▁abab"
    total = [0.0, 0.0]
    for cut in itertools.product((0, 1), repeat=len(text) - 1):
        ends = [0, *(k + 1 for k, c in enumerate(cut) if c), len(text)]
        parts = [text[a:b] for a, b in itertools.pairwise(ends)]
        if all(p in pieces for p in parts):
            total = [t + math.prod(pieces[p][k] for p in parts) for k, t in enumerate(total)]
    assert np.allclose(model.word("abab"), np.log(total))
    some = ["abab", "a", "bzb", "ab" * 40, "ba"]
    assert np.allclose(model.words(some), [model.word(w) for w in some])
    assert np.isfinite(model.word("abz" * 40_000)).all()


def test_language_of_held_out_texts(spark):
    rows = [(k, say(w, k), lang, "s", 1) for lang, w in (("en", ENGLISH), ("fr", FRENCH)) for k in range(lang == "fr", 80, 2)]
    train = spark.createDataFrame([*rows, (900, None, "en", "s", 0), (901, "zzz", None, "s", 3)], DOCS)
    model = language.train(train, tokenizer_file("piece_bpe_32k.model"))
    odd = [None, "", "12 345 -- ½ ² ①", "THE RIVER", say(FRENCH, 999, 30_000)]
    texts = [*odd, *(say(ENGLISH, 1000 + k) for k in range(20)), *(say(FRENCH, 2000 + k) for k in range(20))]
    got = {r.doc_id: r for r in language.predict(docs(spark, texts), model).collect()}
    assert [got[k].lang_pred for k in range(5)] == ["und", "und", "und", "en", "fr"]
    assert [got[k].lang_pred for k in range(5, 45)] == ["en"] * 20 + ["fr"] * 20
    assert all(0 <= r.score <= 1 for r in got.values())
    none = language.train(train.limit(0), tokenizer_file("piece_bpe_32k.model"))
    assert language.predict(docs(spark, ["word"]), none).first().lang_pred == "und"


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    counts = np.array([3, 1, 4])
    starts, good, link = np.array([0, 3, 4]), rng.normal(size=8), rng.normal(size=(2, 2))
    want, moves = np.zeros(8), np.zeros((2, 2))
    for s, n in zip(starts, counts):
        states = list(itertools.product((0, 1), repeat=n))
        weight = [math.exp(sum((2 * y - 1) * g / 2 for y, g in zip(ys, good[s:s + n])) + sum(link[a, b] for a, b in itertools.pairwise(ys))) for ys in states]
        for ys, w in zip(states, weight):
            want[s:s + n] += np.array(ys) * w / sum(weight)
            for a, b in itertools.pairwise(ys):
                moves[a, b] += w / sum(weight)
    got, found = quality.marginals(good, link, starts, counts)
    assert np.allclose(got, want) and np.allclose(found, moves)


def test_quality_of_held_out_texts(spark):
    good = lambda k: "\n".join(prose(k + j, 12).capitalize() + "." for j in range(4))
    bad = lambda k: "\n".join((prose(k, 1) + " ") * 15 if k % 2 else prose(k + j, 8).upper().replace(" ", "!! $$ ") for j in range(4))
    texts = [f(100 * k) if f is good else f(101 * k) for k in range(60) for f in (good, bad)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)] + [(5000, 1), (81, None)], "doc_id long, quality int")
    table = docs(spark, [*texts, None, "", "x" * 200_000])
    got = {r.doc_id: r for r in quality.score(table, quality.train(table, labels)).collect()}
    right = sum(got[i].predicted == 1 - i % 2 for i in range(80, 120))
    assert right >= 38 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values()) and len(got) == 123
    assert quality.score(table, quality.train(table, labels.limit(0))).where("score = 0.5").count() == 123


def test_severity_of_held_out_texts(spark):
    """The insults are made-up words."""
    rng, insults = random.Random(1), ["zorgface", "blurghead", "snivelbag", "grimwart"]
    texts = []
    for k in range(200):
        words = prose(k, 60).split()
        for _ in range((0, 6, 0, 3)[k % 4]):
            words.insert(rng.randrange(60), rng.choice(insults) + rng.choice(["", "s", "ish"]))
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(121, None)], "doc_id long, toxic int")
    table = docs(spark, [*texts, None, ""])
    got = {r.doc_id: r for r in toxicity.severity(table, toxicity.train(table, labels)).collect()}
    assert sum(got[i].toxic == bool(i % 2) for i in range(120, 200)) >= 78 and not got[200].toxic and not got[201].toxic
    mean = lambda k: np.mean([got[i].severity for i in range(120 + k, 200, 4)])
    assert mean(1) > mean(3) > mean(0)
    assert {r.severity for r in toxicity.severity(table, toxicity.train(table, labels.limit(0))).collect()} == {0.0}


def test_ordinal_slope_is_the_gradient():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 2))
    grade = np.searchsorted([0.0, 2.0], x @ [2.0, -1.0] + rng.logistic(size=400))
    weights, thresholds = toxicity.fit_ordinal(x, grade, 3)
    assert np.allclose(weights, [2, -1], atol=0.5) and np.allclose(thresholds, [0, 2], atol=0.5)
