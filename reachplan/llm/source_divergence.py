"""How far the wording of each source departs from that of its language.

Terms are counted in numpy, grouped by their length in bytes. A term of up to
eight bytes is packed into one 64-bit word and one of up to sixteen into two;
those are radix-sorted, and runs of equal words are counted. Longer terms are
sorted as bytes, apart for each length. Tasks send their counts, never texts, to
the shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachplan.llm.common import write_once
from reachplan.operators.relational import bounded_broadcast

#: ASCII letters in lower case and all bytes of other characters make terms.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 0 for c in range(256))
#: Bytes of text that are counted together.
BUFFER = 4_000_000
#: Smoothed shares are whole numbers of billionths.
UNIT = 1_000_000_000


def _radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable order by the given 64-bit words, the last word counting least."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _buckets(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Members of each length bucket in sorted order, with the keys they are sorted by."""
    at = np.ndarray(len(raw) - 7, ">u8", raw, strides=(1,))  # the eight bytes from every place on
    head = lambda first, count: at[first].astype(np.uint64) >> (8 * (8 - count)).astype(np.uint64) << (8 * (8 - count)).astype(np.uint64)
    for words in (1, 2):
        members = np.flatnonzero((sizes > 8 * (words - 1)) & (sizes <= 8 * words))
        if len(members):
            first, size = starts[members], sizes[members]
            keys = [head(first, np.minimum(size, 8))] if words == 1 else [at[first].astype(np.uint64), head(first + 8, size - 8)]
            order = _radix_order(keys)
            yield members[order], [k[order] for k in keys]
    for size in np.unique(sizes[sizes > 16]).tolist():
        members = np.flatnonzero(sizes == size)
        keys = np.stack([raw[s:s + size] for s in starts[members].tolist()]).view(f"S{size}").ravel()
        order = np.argsort(keys, kind="stable")
        yield members[order], [keys[order]]


def count_terms(texts: list[bytes], groups: list[int]) -> Iterator[tuple[int, bytes, int, int]]:
    """Group, term, occurrences and number of texts with it, for each group's distinct terms."""
    by_group = sorted(range(len(texts)), key=groups.__getitem__)
    joined = b"\0".join([texts[k] for k in by_group]).translate(FOLD)
    raw = np.frombuffer(b"\0" + joined + bytes(17), np.uint8)
    edges = np.flatnonzero(np.diff(raw != 0)) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    text = np.searchsorted(np.cumsum([0] + [len(texts[k]) + 1 for k in by_group]), starts - 1, "right") - 1
    group = np.array([groups[k] for k in by_group])
    joined = raw.tobytes()
    for members, keys in _buckets(raw, starts, sizes):
        # The sort is stable, so equal terms stay in the order of groups and texts.
        of_text = text[members]
        of_group = group[of_text]
        new_term = np.concatenate([[True], np.any([k[1:] != k[:-1] for k in [*keys, of_group]], axis=0)])
        new_text = new_term | np.concatenate([[True], of_text[1:] != of_text[:-1]])
        runs = np.flatnonzero(new_term)
        counts, spread = np.diff(np.append(runs, len(members))), np.add.reduceat(new_text.astype(np.int64), runs)
        first, size = starts[members[runs]], sizes[members[runs]]
        for g, a, n, count, docs in zip(of_group[runs].tolist(), first.tolist(), size.tolist(), counts.tolist(), spread.tolist()):
            yield g, joined[a:a + n], count, docs


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in parts of about ``BUFFER`` bytes that cut no term."""
    start = 0
    while start < len(text):
        end = start + BUFFER
        while end < len(text) and FOLD[text[end]]:
            end += 1
        yield text[start:end]
        start = end


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, occurrences ``n`` and number ``docs`` of documents with the term.

    Every group also has a row with an empty term and zeros, so groups without
    terms aren't lost.
    """

    def rows(found: Iterator[tuple], groups: dict) -> pa.RecordBatch:
        names = list(groups)
        found = [(*names[g], term, n, docs) for g, term, n, docs in found] + [(*name, b"", 0, 0) for name in names]
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, numbers, groups, size = [], [], {}, 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if len(text) > BUFFER:  # counted alone and in parts, as one document
                    total = Counter()
                    for piece in _pieces(text):
                        total.update({term: n for _, term, n, _ in count_terms([piece], [0])})
                    yield rows(((0, term, n, 1) for term, n in total.items()), {(lang, source): 0})
                    continue
                texts.append(text)
                numbers.append(groups.setdefault((lang, source), len(groups)))
                size += len(text)
                if size > BUFFER:
                    yield rows(count_terms(texts, numbers), groups)
                    texts, numbers, groups, size = [], [], {}, 0
        if texts:
            yield rows(count_terms(texts, numbers), groups)

    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    columns = docs.select(known("lang"), known("source"), F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    counted = columns.mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    summed = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return summed.withColumn("term", F.col("term").cast("string"))


def _share(n: str, total: str) -> F.Column:
    """Smoothed share in billionths, rounded down; decimals hold products that 64 bits can't."""
    return F.expr(f"1 + cast({UNIT} as decimal(10,0)) * cast({n} + 2 as decimal(19,0)) div cast({total} + 2 * n_terms as decimal(19,0))")


def _pair_distances(key: tuple, terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Divergence of each pair of a language's sources, summed over some of its terms."""
    sources = sources.sort_values("source", ignore_index=True)
    names = sources["source"].to_numpy(object)
    row, _ = pd.factorize(terms["term"])
    shares = np.tile(sources["unseen"].to_numpy(np.int64), (row.max(initial=-1) + 1, 1))
    shares[row, pd.Index(names).get_indexer(terms["source"])] = terms["share"]
    first, second = np.triu_indices(len(names), 1)
    values = [np.zeros(0, np.int64)]
    for k in range(len(names) - 1):
        p, q = shares[:, k:k + 1], shares[:, k + 1:]
        values.append(((p - q) ** 2 // (p + q)).sum(0))
    return pd.DataFrame({"lang": key[0], "source": names[first], "item": names[second], "value": np.concatenate(values)}).astype({"lang": object, "source": object, "item": object})


def audit(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Divergence between sources of a language, and the terms that set a source apart.

    A language keeps the terms that stand in at least ``least_docs`` of its
    documents. Each source's smoothed shares of them are compared, in whole
    billionths, with those of every other source (part ``pair``) and with the
    whole language's (part ``term``: the ``top`` terms that the source uses more).
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Null texts, languages and sources count as empty ones. Every row is a
    document of its own, repeated rows too. A language with one source has no
    pairs; without kept terms its pairs have the value 0. Other columns are
    ignored; an empty table gives an empty result.
    """
    counts = write_once(term_counts(docs), "term-counts")
    groups = counts.where("term = ''").select("lang", "source")
    terms = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    used = write_once(counts.where("term != ''").drop("docs").join(terms.drop("docs"), ["lang", "term"]), "kept-terms")

    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    vocabulary = used.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    sizes = groups.groupBy("lang").agg(F.count("*").alias("n_sources")).join(vocabulary, "lang", "left").na.fill(0)
    # Sources and terms grow in step in a bucket, so its pairs are never more than its shares.
    sizes = sizes.withColumn("buckets", F.ceil(F.col("n_terms") / F.greatest(F.lit(256), "n_sources")))
    sizes = groups.join(totals, ["lang", "source"], "left").na.fill(0).join(bounded_broadcast(sizes), "lang")
    sizes = bounded_broadcast(write_once(sizes.withColumn("buckets", F.greatest(F.lit(1), "buckets")), "group-sizes"))

    shares = used.join(sizes, ["lang", "source"]).withColumn("share", _share("n", "total"))
    lang_share = _share("lang_n", "lang_total")
    marked = shares.withColumn("of_lang", lang_share).where("share > of_lang").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(share - of_lang) * (share - of_lang) div (share + of_lang)").alias("value")
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marked = marked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)

    bucket = F.pmod(F.xxhash64("term"), F.col("buckets")).alias("bucket")
    left = shares.select("lang", bucket, "source", "term", "share").groupBy("lang", "bucket")
    unseen = F.when(F.col("n_terms") > 0, _share("0", "total")).otherwise(1).alias("unseen")
    right = sizes.select("lang", "source", unseen, F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)).alias("bucket")).groupBy("lang", "bucket")
    pairs = left.cogroup(right).applyInPandas(_pair_distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    pairs = pairs.select("lang", F.explode(both).alias("p"), "value").select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(marked)
