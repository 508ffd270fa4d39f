"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered index.

A document's fingerprint has a bit for each of 64 positions, set when more than
half of its shingles' hashes have it set, so similar texts get fingerprints
that differ in few bits. Pairs within ``max_bits`` are found in two steps:

* Routing. The fingerprint is cut into four blocks of 16 bits. Two fingerprints
  that differ in at most two bits agree on at least two blocks, so each is sent
  to the six tasks that its pairs of blocks name. No task sees all fingerprints.
* Index. A task sorts its fingerprints by Gray rank, which puts codes that
  share leading bits side by side, and builds a tree over the order. An upper
  node stores the bits that all fingerprints below it share. Two nodes whose
  shared bits already differ in more than ``max_bits`` places are dropped with
  everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.llm.common import local_roots, write_once
from reachplan.llm.components import connected_components

BLOCK_BITS = 16
BLOCK_PAIRS = tuple(combinations(range(4), 2))
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)
FANOUT = 8
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    ASCII letters are lower-cased and words end at ASCII white space. Fewer
    words than a shingle holds make one shingle. Any length is read in slices.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    total, ones = 0, np.zeros(64, np.int64)
    while part := list(islice(hashes, 65_536)):
        total += len(part)
        ones += np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _first_blocks(codes: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
    """Move the two blocks of ``pair`` to the top; the order of the others doesn't matter."""
    order = [*pair, *(k for k in range(4) if k not in pair)]
    out = np.zeros_like(codes)
    for place, k in enumerate(order):
        out |= ((codes >> np.uint64(BLOCK_BITS * k)) & np.uint64(0xFFFF)) << np.uint64(BLOCK_BITS * (3 - place))
    return out


def close_pairs(codes: np.ndarray, max_bits: int, equal: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct codes that differ in at most ``max_bits`` bits.

    ``codes`` are in Gray order. ``equal`` masks bits that must not differ at
    all. Each level of the tree keeps, for ``FANOUT`` nodes below, the mask of
    bits they share and those bits' values. Pairs are expanded depth first in
    slices, so memory stays bounded however many pairs there are.
    """
    equal = np.uint64(equal)
    levels = [(codes, np.full(len(codes), ALL_BITS))]
    while len(levels[-1][0]) > FANOUT:
        bits, shared = levels[-1]
        starts = np.arange(0, len(bits), FANOUT)
        some, common = np.bitwise_or.reduceat(bits & shared, starts), np.bitwise_and.reduceat(shared, starts)
        every = np.bitwise_and.reduceat(bits | ~shared, starts)
        common &= ~(some ^ every)
        levels.append((every & common, common))
    top = len(levels[-1][0])
    i, j = np.triu_indices(top)
    work = [(len(levels) - 1, i, j)]
    fan = np.arange(FANOUT)
    while work:
        level, i, j = work.pop()
        if len(i) > PAIRS_AT_ONCE:
            work += [(level, i[PAIRS_AT_ONCE:], j[PAIRS_AT_ONCE:])]
            i, j = i[:PAIRS_AT_ONCE], j[:PAIRS_AT_ONCE]
        bits, shared = levels[level]
        apart = (bits[i] ^ bits[j]) & shared[i] & shared[j]
        near = (np.bitwise_count(apart) <= max_bits) & (apart & equal == 0)
        i, j = i[near], j[near]
        if level == 0:
            if (other := i != j).any():
                yield i[other], j[other]
        elif len(i):
            below = len(levels[level - 1][0])
            a = np.repeat(i[:, None] * FANOUT + fan, FANOUT, axis=1).ravel()
            b = np.tile(j[:, None] * FANOUT + fan, FANOUT).ravel()
            real = (a <= b) & (a < below) & (b < below)
            work.append((level - 1, a[real], b[real]))


def near_links(codes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``-``b`` that connect every group of fingerprints within ``max_bits`` steps.

    ``codes`` holds distinct values of ``fingerprint``. Each task returns at
    most one link per fingerprint (to the first of its local group), never all
    pairs of a group.
    """
    if max_bits > 2:
        raise ValueError("routing by two equal blocks of four finds differences of up to two bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        ways, values = (np.concatenate(x) for x in zip(*parts))
        values = values.view(np.uint64)
        for way, pair in enumerate(BLOCK_PAIRS):
            back = values[ways == way]
            own = _first_blocks(back, pair)
            order = np.argsort(gray_rank(own), kind="stable")
            own, back = own[order], back[order]
            root = np.arange(len(own))
            for i, j in close_pairs(own, max_bits, equal=0xFFFFFFFF00000000):
                root = local_roots(len(own), root[i], root[j])[root]
            linked = np.flatnonzero(root != np.arange(len(own)))
            if len(linked):
                yield pa.record_batch([pa.array(back[linked].view(np.int64)), pa.array(back[root[linked]].view(np.int64))], ["a", "b"])

    masks = [sum(0xFFFF << (BLOCK_BITS * k) for k in pair) for pair in BLOCK_PAIRS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(k).alias("way"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)])
    routed = codes.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.way", "key.bits")
    return routed.repartition("way", "bits").select("way", "fingerprint").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id`` (the smallest ``doc_id`` of the group, its own for a
    document without near copies). Equal fingerprints are one node, so
    thousands of exact copies cost no more than one. Null, empty and blank
    texts share fingerprint zero and link like any other. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    codes = write_once(fingerprints(docs, shingle_words), "fingerprints")
    first = codes.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    nodes = write_once(first, "fingerprint-nodes")
    roots = write_once(connected_components(near_links(nodes.select("fingerprint"), max_bits)), "fingerprint-roots")
    labelled = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = write_once(labelled.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return codes.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
