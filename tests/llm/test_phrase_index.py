from __future__ import annotations

import random
import re

from reachplan.llm import phrase_index as op
from rows import docs, prose

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    return WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(texts, items, size=10):
    out = {}
    for i, text in enumerate(texts):
        words, hit, found = plain(text), set(), set()
        for item, phrase in items:
            phrase = plain(phrase)
            for k in range(max(1, len(phrase) - size + 1)) if phrase else ():
                window = phrase[k:k + size]
                for s in range(len(words) - len(window) + 1):
                    if words[s:s + len(window)] == window:
                        hit.update(range(s, s + len(window)))
                        found.add(str(item))
        out[i] = (len(words), len(hit), sorted(found), bool(hit))
    return out


def test_hits_equal_brute_force(spark):
    rng = random.Random(3)
    items = [(k, prose(k, 25, 40)) for k in range(12)] + [(20, "Short, ITEM"), (21, ""), (22, None), (23, "É—clair 42"), (23, "a a a"), (None, "zz")]
    texts = [None, "", "short item", "short-item short", "item", "éclair é clair 42", "É clair_42", "a a a a b a a", prose(9, 30_000, 40)]
    for k in range(60):
        phrase = (items[rng.randrange(12)][1]).split()
        cut = rng.randrange(0, 15)
        texts.append(f"{prose(100 + k, 30, 40)} {', '.join(phrase[cut:cut + rng.randrange(8, 14)]).upper()}. {prose(200 + k, 20, 40)}")
        texts.append(prose(k, 25, 40)[:-3])
    got = op.contamination(docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    want = expected(texts, [(i, t) for i, t in items if i is not None])
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want


def test_shards_search_and_proximity(spark):
    texts = ["one two three", "four", "two x three one", None, "three one two"]
    index = op.build_index(docs(spark, texts).coalesce(1), shard_words=4)
    assert index.count() == 3
    items = spark.createDataFrame([("i", "one two"), ("j", "two three four")], "item_id string, text string")
    found = {tuple(r) for r in op.search(index, items, block_bytes=5).collect()}
    assert found == {(0, "i", 0, 1), (4, "i", 1, 2)}
    shard = op.Shard(**op.build_index(docs(spark, ["a b c a x b"]).coalesce(1)).first().asDict())
    assert shard.find([b"a", b"b"]).tolist() == [0]
    assert shard.find([b"a", b"b"], slack=1).tolist() == [0, 3]
    assert op.contamination(docs(spark, []), items).count() == 0
    assert op.contamination(docs(spark, texts), items.limit(0)).where("contaminated").count() == 0


def test_rows_with_missing_and_repeated_ids_are_judged_by_their_own_text(spark):
    table = docs(spark, ["short item", "clean text"]).selectExpr("if(doc_id < 9, 5L, 0L) as doc_id", "text")
    table = table.union(docs(spark, ["a short item", "clean"]).selectExpr("null as doc_id", "text"))
    items = spark.createDataFrame([("i", "short item")], "item_id string, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit, r.contaminated) for r in op.contamination(table, items).collect())
    assert got == [(0, 1, 0, False), (0, 3, 2, True), (5, 2, 0, False), (5, 2, 2, True)]
