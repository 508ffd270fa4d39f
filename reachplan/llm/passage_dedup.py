"""Passages that repeat across documents, found by MinHash over small paragraphs.

A repeated passage may start and end anywhere in a line, so long lines are cut
into paragraphs by content: a word begins one when its hash is the smallest among
its neighbours. Inside a passage the cuts fall at the same words wherever the
passage stands. Lines always end a paragraph, so a footer that many pages share
doesn't make their other words look alike.

Each paragraph gets the smallest of its five-word shingle hashes under several
functions. Two of them are bands of one row: paragraphs with Jaccard similarity
``s`` share one with probability 1 - (1 - s)^2, 96% at 0.8, and a passage has
several paragraphs. Set sizes and a sketch of four bits of each minimum drop
unlikely pairs before the exact Jaccard similarity is checked on the shingles
themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reachplan.llm.common import write_once
from reachplan.llm.components import connected_components
from reachplan.llm.phrase_index import words_of

SHINGLE_WORDS = 5
#: Neighbours on either side that a paragraph's first word must beat; paragraphs have more words than this.
RADIUS = 8
#: Functions whose minima make the sketch, sixteen to a number.
SKETCH = 32
#: Of the sketch's parts, so many may differ in candidates; six do on average at similarity 0.8.
MOST_DIFFERENT = 10
#: Bits by which rows are picked before they are shuffled, 64 to a row of the table that holds them.
PICKING_BITS = 1 << 26


def _mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of each number (SplitMix64's finaliser)."""
    x = x + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def cuts(word_hashes: np.ndarray) -> np.ndarray:
    """First words of the paragraphs after the first one."""
    n = len(word_hashes)
    if n <= 2 * RADIUS:
        return np.zeros(0, np.int64)
    value = _mixed(word_hashes[1:] * np.uint64(31) + word_hashes[:-1], 1)  # of words 1 to n - 1
    window = np.lib.stride_tricks.sliding_window_view(value, RADIUS).min(1)
    inner = np.arange(RADIUS, len(value) - RADIUS)
    return inner[(value[inner] < window[inner - RADIUS]) & (value[inner] <= window[inner + 1])] + 1


def paragraphs(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All shingle hashes of a text, and for each paragraph its shingles' range, first word, words and 64-bit name.

    Paragraphs shorter than a shingle are left out.
    """
    lines = [words_of(line) for line in (text or b"").split(b"\n")]
    words = list(chain.from_iterable(lines))
    if len(words) < SHINGLE_WORDS:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.reshape(0, 2), none, none.astype(np.uint64)
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    line_starts = np.unique(np.concatenate([[0], np.cumsum([len(x) for x in lines])]))
    inner = cuts(hashes)
    line = np.searchsorted(line_starts, inner, "right")
    inner = inner[(inner - line_starts[line - 1] > RADIUS) & (line_starts[line] - inner > RADIUS)]
    bounds = np.sort(np.concatenate([line_starts, inner]))
    n_words, first = np.diff(bounds), bounds[:-1]
    first, n_words = first[n_words >= SHINGLE_WORDS], n_words[n_words >= SHINGLE_WORDS]
    shingles = np.zeros(len(words) - SHINGLE_WORDS + 1, np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles = shingles * np.uint64(0x100000001B3) + hashes[k:k + len(shingles)]
    shingles, ranges = _mixed(shingles, 2), np.stack([first, first + n_words - SHINGLE_WORDS + 1], 1)
    if not len(first):
        return shingles, ranges, n_words, shingles[:0]
    return shingles, ranges, n_words, _mixed(_over(np.add, shingles, ranges) + n_words.astype(np.uint64), 4)


def _over(how: np.ufunc, x: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    return how.reduceat(np.append(x, x[-1:]), ranges.ravel())[::2]


def _distinct(shingles: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Number of different shingles in each paragraph."""
    size = ranges[:, 1] - ranges[:, 0]
    place = np.repeat(ranges[:, 0] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    owner = np.repeat(np.arange(len(ranges), dtype=np.uint64), size)
    both = np.sort((owner << np.uint64(40)) | (shingles[place] >> np.uint64(24)))
    new = np.append(True, both[1:] != both[:-1])
    return np.bincount((both[new] >> np.uint64(40)).astype(np.int64), minlength=len(ranges))


def _signatures(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in types]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles, ranges, n_words, names = paragraphs(text.as_py())
                if len(ranges):
                    least = [_over(np.minimum, _mixed(shingles, 3 + k), ranges) for k in range(SKETCH)]
                    sketches = [sum((x & np.uint64(15)) << np.uint64(4 * k) for k, x in enumerate(least[i:i + 16])) for i in (0, 16)]
                    found = np.full(len(ranges), doc_id), ranges[:, 0], n_words, names, _distinct(shingles, ranges), least[0], least[1], *sketches
                    for column, x in zip(columns, found):
                        column.append(x)
            if columns[0]:
                yield pa.record_batch([pa.array(np.concatenate(c).astype(t)) for c, t in zip(columns, types)], names_of)

    types = (np.int64, np.int32, np.int32, np.int64, np.int32, *[np.int64] * 4)
    schema = "doc_id long, first int, n_words int, paragraph long, size int, band0 long, band1 long, sketch0 long, sketch1 long"
    names_of = [c.split()[0] for c in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, schema)


def picked(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``wanted``, and a few others: what a join with it needs to shuffle.

    Every wanted key sets one of ``PICKING_BITS`` bits. Their table has a bounded
    size, so each task can have it whole and the other rows never move.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(PICKING_BITS))
    bit = F.expr("shiftleft(1L, cast(_place % 64 as int))")
    bits = wanted.select(place.alias("_place")).groupBy(F.expr("_place div 64").alias("_row")).agg(F.bit_or(bit).alias("_bits"))
    return rows.withColumn("_place", place).join(F.broadcast(bits), (F.expr("_place div 64") == F.col("_row")) & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi").drop("_place")


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Shingle hashes of the ``wanted`` paragraphs, each computed in one document that has it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable((b.slice(k, 500) for k in range(0, b.num_rows, 500)) for b in batches):
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles, ranges, _, names = paragraphs(text.as_py())
                place = dict(zip(names.astype(np.int64).tolist(), ranges.tolist()))
                found += [(doc_id, name, shingles[a:b].astype(np.int64)) for name, (a, b) in place.items()]
            columns = zip(*found) if found else ([], [], [])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int64())))], ["doc_id", "paragraph", "shingles"])

    # Texts stay where they are read; only the paragraphs asked for leave.
    wanted = write_once(wanted.select("doc_id", "paragraph"), "paragraph-places")
    texts = picked(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")), wanted, "doc_id")
    sets = picked(texts.mapInArrow(run, "doc_id long, paragraph long, shingles array<long>"), wanted, "paragraph")
    return sets.join(wanted, ["doc_id", "paragraph"]).select("paragraph", F.array_distinct("shingles").alias("shingles"))


def _alike(a: str, b: str, similarity: float) -> Column:
    """Whether the sizes and sketches of two paragraphs leave the similarity possible."""
    different = F.lit(0)
    for k in ("sketch0", "sketch1"):
        unlike = F.col(f"{a}.{k}").bitwiseXOR(F.col(f"{b}.{k}"))
        parts = reduce(Column.bitwiseOR, [F.shiftrightunsigned(unlike, bit) for bit in range(4)]).bitwiseAND(F.lit(0x1111111111111111))
        different = different + F.bit_count(parts)
    sizes = F.col(f"{a}.size"), F.col(f"{b}.size")
    return (F.least(*sizes) >= similarity * F.greatest(*sizes)) & (different <= MOST_DIFFERENT)


def _similar(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of the paragraph pairs ``a``, ``b`` (found in ``doc_a``, ``doc_b``) whose shingle sets are similar enough."""
    pairs = write_once(pairs.distinct(), "paragraph-pairs")
    ends = pairs.select(F.col("a").alias("paragraph"), F.col("doc_a").alias("doc_id")).union(pairs.select("b", "doc_b")).distinct()
    sets = write_once(_shingle_sets(docs, ends), "paragraph-shingles")
    both = pairs.join(sets.select(F.col("paragraph").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("paragraph").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared >= similarity * (F.size("x") + F.size("y") - shared)).select("a", "b")


def repeated_passages(docs: DataFrame, similarity: float = 0.8, least_words: int = 16) -> DataFrame:
    """Passages of at least ``least_words`` words that more than one document has.

    Returns a row for each occurrence: ``doc_id``, ``first`` (its first word's
    number), ``n_words``, ``source_doc_id`` (the first document of the group that
    its first paragraph belongs to) and ``removed`` (false in that document).
    Repeated paragraphs less than five words apart make one passage. Paragraphs are grouped when a
    chain of Jaccard similarities of at least ``similarity`` connects them.
    Words are those of ``phrase_index``. Null and empty texts have no passages;
    other columns are ignored; an empty table gives an empty result.
    """
    all_of = write_once(_signatures(docs), "paragraphs")
    forms = write_once(
        all_of.groupBy("paragraph").agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_doc"), *[F.min(c).alias(c) for c in ("size", "band0", "band1", "sketch0", "sketch1")]
        ), "paragraph-forms")

    # Paragraphs of a band first meet its smallest one only. Whatever that connects
    # needs no further comparison, so copies by the thousand with small edits cost a
    # link each and not a pair with each other; only the rest meet one another.
    form = F.struct("paragraph", "doc_id", "size", "sketch0", "sketch1", "band0").alias("form")
    routed = forms.select(form, F.explode(F.array("band0", "band1")).alias("band"))
    hubs = routed.groupBy("band").agg(F.min("form.paragraph").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    hubs = write_once(hubs, "paragraph-hubs")  # most bands are one paragraph's alone
    met = write_once(picked(routed, hubs, "band").join(hubs, "band"), "paragraph-bands")
    hub = met.where("form.paragraph = first").select("band", F.col("form").alias("hub"))
    ends = lambda a, b: [F.col(f"{a}.paragraph").alias("a"), F.col(f"{b}.paragraph").alias("b"), F.col(f"{a}.doc_id").alias("doc_a"), F.col(f"{b}.doc_id").alias("doc_b")]
    to_hub = met.where("form.paragraph != first").join(hub, "band").where(_alike("hub", "form", similarity))
    star = write_once(_similar(docs, to_hub.select(ends("hub", "form")), similarity), "paragraph-links")
    near = write_once(connected_components(star), "paragraph-roots")
    placed = met.join(near, F.col("form.paragraph") == near.node, "left").select("band", "form", F.coalesce("root", "form.paragraph").alias("root"))
    p, q = (placed.select("band", F.col("root").alias(f"{x}_root"), F.col("form").alias(x)) for x in "pq")
    once = (F.col("band") == F.col("p.band0")) | (F.col("p.band0") != F.col("q.band0"))
    apart = p.join(q, "band").where("p.paragraph < q.paragraph and p_root != q_root").where(once & _alike("p", "q", similarity))
    others = _similar(docs, apart.select(ends("p", "q")), similarity)
    roots = write_once(connected_components(near.select(F.col("root").alias("a"), F.col("node").alias("b")).union(others)), "paragraph-roots")

    # Only paragraphs that several documents have or that are linked can repeat.
    grouped = forms.join(roots, forms.paragraph == roots.node, "left").where("root is not null or doc_id < last_doc").select(
        "paragraph", "doc_id", "last_doc", F.coalesce("root", "paragraph").alias("root"))
    owners = grouped.groupBy("root").agg(F.min("doc_id").alias("source_doc_id"), F.max("last_doc").alias("last")).where("source_doc_id < last")
    repeats = write_once(grouped.join(owners, "root").select("paragraph", "source_doc_id"), "paragraph-groups")

    found = all_of.select("doc_id", "first", "n_words", "paragraph").join(repeats, "paragraph").withColumn("removed", F.col("doc_id") != F.col("source_doc_id"))
    order = Window.partitionBy("doc_id").orderBy("first")
    gap = F.col("first") - F.lag(F.col("first") + F.col("n_words")).over(order)
    joins = (gap < SHINGLE_WORDS) & (F.lag("removed").over(order) == F.col("removed"))
    runs = found.withColumn("run", F.sum(F.when(joins, 0).otherwise(1)).over(order))
    passages = runs.groupBy("doc_id", "run").agg(
        F.min("first").cast("long").alias("first"), (F.max(F.col("first") + F.col("n_words")) - F.min("first")).cast("long").alias("n_words"), F.min_by("source_doc_id", "first").alias("source_doc_id"), F.first("removed").alias("removed"))
    return passages.where(F.col("n_words") >= least_words).drop("run")
