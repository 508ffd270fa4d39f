from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reachplan.llm import source_divergence as op
from rows import DOCS

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(rows, least_docs):
    """The audit by dictionaries and Python's whole numbers."""
    rows = [(lang or "", source or "", terms_of(text)) for _, text, lang, source, _ in rows]
    out = set()
    for lang in {r[0] for r in rows}:
        docs = Counter(t for r in rows if r[0] == lang for t in set(r[2]))
        kept = [t for t in docs if docs[t] >= least_docs]
        count = {s: Counter() for s in {r[1] for r in rows if r[0] == lang}}
        for _, source, terms in (r for r in rows if r[0] == lang):
            count[source].update(t for t in terms if docs[t] >= least_docs)
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}
        whole, shares = share(sum(count.values(), Counter())), {s: share(c) for s, c in count.items()}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s, p in shares.items():
            pairs = [(-sum(f(p[t], q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s]
            marked = [(-f(p[t], whole[t]), t.encode()) for t in kept if count[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marked)[:10])):
                out |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("least_docs", [1, 4])
def test_equals_plain_computation(spark, least_docs, monkeypatch):
    rng = random.Random(7)
    words = ["a", "ß", "Éa", "eightish", "ninechars", "sixteen_letters", "sixteencharacter", "seventeenletters" + "x", "日本語日本語", "UPPER", "z" * 40, "don't"]
    words += [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    make = lambda: " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randrange(40)))
    rows = [(i, make(), rng.choice(["en", "en", "de", None]), rng.choice(["x", "x", "y", "z", None]), i) for i in range(150)]
    rows += [rows[0]] * 5 + [(None, None, "fr", "x", 1), (None, "", "fr", "y", 1), (1, "only " * 30, "it", "x", None)]
    got = [tuple(r) for r in op.audit(spark.createDataFrame(rows, DOCS).repartition(5), least_docs).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, least_docs)


def test_no_documents(spark):
    assert op.audit(spark.createDataFrame([], DOCS)).count() == 0


def test_long_texts_are_counted_once_and_whole(spark):
    text = "ab cdefghijk " * (op.BUFFER // 13) + "tail" * 1000
    got = {r.term: (r.n, r.docs) for r in op.term_counts(spark.createDataFrame([(1, text, "en", "s", 1)], DOCS)).collect()}
    assert got == {"": (0, 0), "ab": (op.BUFFER // 13, 1), "cdefghijk": (op.BUFFER // 13, 1), "tail" * 1000: (1, 1)}


def test_large_counts_stay_exact(spark):
    row = spark.sql("select 999999999999 as n, 1000000000000 as total, 7 as n_terms").select(op._share("n", "total")).first()
    assert row[0] == 1 + 10**9 * (999999999999 + 2) // (10**12 + 14)
