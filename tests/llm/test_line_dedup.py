from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from reachplan.llm import line_dedup as op
from rows import docs, groups, prose


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_simhash_counts_every_length(spark):
    texts = ["start " + " ".join(f"w{k}x{i}" for i in range(n)) + " again again" for k, n in enumerate((1, 2, 3, 61, 700, 3000, 16_383, 70_000))]
    df = docs(spark, texts)
    hashes = {r.doc_id: r.h for r in df.select("doc_id", F.transform(F.array_distinct(F.split("text", " ")), lambda w: F.xxhash64(w)).alias("h")).collect()}
    got = {r.doc_id: r.bits for r in op.hashed_lines(df).collect()}
    for k, h in hashes.items():
        assert got[k] & (2**64 - 1) == sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    assert len(got) == len(texts)


def test_groups_and_removal(spark):
    rng = random.Random(1)
    base = [prose(k, 40) for k in range(6)]
    texts = [None, "", "\n \n--", "Only Line", "only, line!\n\nonly line\nnew words here"]
    for k in range(30):
        words = base[k % 6].split()
        words[rng.randrange(40)] = f"x{k}"
        texts.append("\n".join([base[k % 6].title() + ".", " ".join(words), prose(50 + k, 12), "Only line."]))
    table = docs(spark, texts)
    got = {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no, r.kept) for r in op.line_groups(table).collect()}
    forms = {(i, k): f for i, t in enumerate(texts) for k, x in enumerate((t or "").split("\n"))
             if (f := re.sub(r"[\W_]+", " ", x.lower()).strip())}
    assert set(got) == set(forms)
    same = [(a, b) for a in forms for b in forms if a < b and forms[a] == forms[b]]
    close = [(a, b) for a in forms for b in forms if a < b and abs(len(forms[a]) - len(forms[b])) < 40 and set(forms[a].split()) & set(forms[b].split())
             and edits(forms[a], forms[b]) <= 0.2 * max(len(forms[a]), len(forms[b]))]
    exact, fuzzy = groups(forms, same), groups(forms, same + close)
    for line, (doc, number, kept) in got.items():
        assert fuzzy[line] == fuzzy[doc, number]  # nothing is joined that a chain of close lines doesn't join
        assert (doc, number) <= exact[line] and kept == ((doc, number) == line)
    assert sum(v[2] for v in got.values()) <= len(set(fuzzy.values())) + 7  # a changed word in forty leaves two equal blocks in over three of four cases

    left = {r.doc_id: r for r in op.without_repeated_lines(table.withColumn("_cut", F.lit(1)).drop("_cut")).collect()}
    assert left[0].text is None and left[1].text == "" and left[2].text == "\n \n--" and left[3].text == "Only Line"
    assert left[4].text == "\nnew words here" and left[4].n_chars == 15
    lines = [x for r in left.values() for x in (r.text or "").split("\n")]
    assert len([x for x in lines if x.lower().startswith("only")]) == 1
    assert op.line_groups(table.limit(0)).count() == 0 and op.without_repeated_lines(table.limit(0)).columns == table.columns


def test_lines_with_changed_words_are_found_at_every_length(spark):
    rng = random.Random(4)
    syllables = ["ba", "den", "ki", "lor", "mu", "nes", "pra", "sti", "to", "vel"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.choice((1, 1, 2, 3, 4))))
    pairs = []
    for n_words in (1, 2, 4, 8, 10, 15, 20, 30, 40):
        for k in range(60):
            a = [word() for _ in range(n_words)] if n_words > 2 else ["".join(rng.choice(syllables) for _ in range(9)) for _ in range(n_words)]
            b = list(a)
            for place in rng.sample(range(n_words), 1 + k % max(1, n_words // 5)):
                # Some words are replaced, some lose a letter, some get a neighbour.
                b[place] = rng.choice((word(), b[place][1:], f"{b[place]} {word()}")) if n_words > 2 else b[place][:9] + b[place][10:]
            pairs.append((n_words, " ".join(a), " ".join(" ".join(b).split())))
    got = {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no) for r in op.line_groups(docs(spark, [f"{a}\n{b}" for _, a, b in pairs])).collect()}
    found = {}
    for k, (n_words, a, b) in enumerate(pairs):
        if edits(a, b) <= 0.2 * max(len(a), len(b)):
            found.setdefault(n_words, []).append(got[k, 0] == got[k, 1])
    shares = {n_words: sum(x) / len(x) for n_words, x in found.items()}
    assert min(map(len, found.values())) > 30 and min(shares.values()) >= 0.95, shares


def test_only_keys_and_lines_are_shuffled_to_find_candidates(spark):
    leads = [(1, 10, 20, 30, 40, 50), (2, 10, 20, 31, 41, 51), (3, 20, 31, None, None, None), (4, 60, None, None, None, None), (5, 20, 31, 90, 91, 92)]
    forms = spark.createDataFrame([(*r, 7) for r in leads], f"line long, {', '.join(f'{c} long' for c in op.LEADS)}, bits long")
    met = op.shared_keys(forms)
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(key") == plan.count("Exchange ") == 1 and "Join" not in plan
    by_key = {}
    for key, line, hub in met.collect():
        by_key.setdefault((key, hub), set()).add(line)
    assert sorted((hub, sorted(lines)) for (_, hub), lines in by_key.items()) == [(1, [1, 2]), (2, [2, 3, 5])]


def test_lines_seldom_meet_by_chance(spark):
    # Made-up lines of frequent words, most of them short, as in real text; no two lines are alike.
    rng = random.Random(8)
    common = ["".join(rng.choice("abcdefghij") for _ in range(rng.choice((5, 5, 6)))) for _ in range(40)]
    rare = ["".join(rng.choice("klmnopqrst") for _ in range(rng.choice((9, 10, 11)))) for _ in range(4000)]
    lines = [" ".join(rng.sample(common, 20) + rng.sample(rare, 6)) for _ in range(1500)]
    met = op.shared_keys(op.led_lines(docs(spark, ["\n".join(lines)])))
    assert met.count() < 150


def test_unlike_lines_with_a_common_passage_leave_no_pairs(spark):
    # Made-up lines that share half their words: they meet, but none is similar to another.
    passage = " ".join(f"commonpassageword{k}" for k in range(12))
    lines = [f"{passage} {prose(100 + k, 14)}" for k in range(60)]
    near = [f"{lines[7]} more", f"{lines[31]} more"]
    got = {r.line_no: r.first_line_no for r in op.line_groups(docs(spark, ["\n".join(lines + near)])).collect()}
    assert got == {k: k for k in range(60)} | {60: 7, 61: 31}


def test_copies_that_first_meet_an_unlike_line_make_few_links(spark, monkeypatch):
    # Made-up lines: eighty near copies share their longest words with a line that is compared with them first and is unlike them.
    shared = " ".join(f"verylongsharedword{k}" for k in range(5))
    copies = [f"{shared} {prose(1, 30)} x{k}" for k in range(80)]
    unlike = [f"{shared} {prose(200 + k, 31)}" for k in range(2000)]
    first = docs(spark, copies + unlike).orderBy(F.xxhash64(op.normal_form(F.col("text")))).first().text
    assert first in unlike
    links, components = [], op.connected_components
    monkeypatch.setattr(op, "connected_components", lambda pairs, *ends: links.append(pairs.count()) or components(pairs, *ends))
    got = {r.line_no: r.first_line_no for r in op.line_groups(docs(spark, ["\n".join([first, *copies])])).collect()}
    assert got == {0: 0} | {k: 1 for k in range(1, 81)}
    assert sum(links) < 1000
