"""Small document tables for the tests of this folder; all texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark, texts, start=0):
    rows = [(start + i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def groups(n, links):
    """Smallest member of each node's component, by plain search."""
    near = {i: set() for i in n}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for i in sorted(n):
        todo = [] if i in out else [i]
        while todo:
            if (x := todo.pop()) not in out:
                out[x] = i
                todo += near[x]
    return out
