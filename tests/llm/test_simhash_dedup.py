from __future__ import annotations

import random

import numpy as np
import xxhash

from reachplan.llm import simhash_dedup as op
from reachplan.llm.components import connected_components
from rows import docs, groups, prose


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    base = [prose(i, 300) for i in range(12)]
    texts = [None, "", " \t\n", "one", "one two", "Ünï  CÔDE x y z", "a b c d e", prose(99, 70_000)]
    for t in base:
        words = t.split()
        texts += [t, t.upper(), t.replace(" ", "  ")]
        for _ in range(6):
            edited = list(words)
            edited[rng.randrange(300)] = "changed"
            texts.append(" ".join(edited))
    got = {r.doc_id: r for r in op.near_duplicate_groups(docs(spark, texts)).collect()}
    codes = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{c:016x}" for i, c in codes.items()}
    links = [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in got.items()} == groups(codes, links)


def test_index_finds_every_close_pair():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 2**63, 40, dtype=np.uint64)
    codes = np.concatenate([codes, *[codes ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(20)]])
    codes = np.unique(codes)
    codes = codes[np.argsort(op.gray_rank(codes))]
    found = {(int(a), int(b)) for i, j in op.close_pairs(codes, 2) for a, b in zip(i, j)}
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 2
    assert found == {(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a < b}


def test_empty_table_and_components_of_a_long_chain(spark):
    assert op.near_duplicate_groups(docs(spark, [])).count() == 0
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}
