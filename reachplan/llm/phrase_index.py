"""Positional inverted index of a corpus, and phrase search for benchmark leaks.

The index is split by document: a shard holds the postings of some whole
documents, as a search engine's does. For each word it lists the places where it
occurs in the shard. A phrase is looked up from its rarest word: the places of
that word, shifted by its offset in the phrase, are the possible starts, and the
other words' places, shifted alike, thin them out. Shards need nothing of each
other, so a search is one pass over the index without a shuffle, and a frequent
word or a text that half the corpus repeats loads no task more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.llm.common import write_once
from reachplan.session import work_dir

#: ASCII letters in lower case, digits and all other characters beyond ASCII make words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
SHARD_SCHEMA = "first_row long, doc_ids array<long>, ends binary, words binary, word_ends binary, places binary"
SPAN_SCHEMA = "row long, doc_id long, item_id string, first long, last long"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _shard(first_row: int, doc_ids: list[int | None], ends: list[int], numbers: _Numbers, parts: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    row = [
        np.array(ends, "<i8").tobytes(), b" ".join(numbers),
        np.cumsum(np.bincount(ids, minlength=len(numbers))).astype("<i8").tobytes(), np.argsort(ids, kind="stable").astype("<i4").tobytes(),
    ]
    head = [pa.array([first_row]), pa.array([doc_ids], pa.list_(pa.int64()))]
    return pa.record_batch([*head, *(pa.array([x], pa.binary()) for x in row)], [c.split()[0] for c in SHARD_SCHEMA.split(", ")])


def build_index(docs: DataFrame, shard_words: int = 1_000_000) -> DataFrame:
    """One row per shard of about ``shard_words`` words; every word of every document has a posting.

    A document longer than that has a shard of its own. Null and empty texts
    have no postings but stay listed, so word counts cover all documents. Rows
    are numbered from ``first_row`` on, since ids may be null or repeated; the
    numbers hold for one written copy of the index.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, ends, numbers, parts, total = [], [], _Numbers(), [], 0
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                if total and total + len(words) > shard_words:
                    yield _shard(row, doc_ids, ends, numbers, parts)
                    row += len(doc_ids)
                    doc_ids, ends, numbers, parts, total = [], [], _Numbers(), [], 0
                parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                total += len(words)
                doc_ids.append(doc_id)
                ends.append(total)
        if doc_ids:
            yield _shard(row, doc_ids, ends, numbers, parts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SHARD_SCHEMA)


class Shard:
    """Postings of one shard row, ready for look-ups."""

    def __init__(self, first_row: int, doc_ids: list[int | None], ends: bytes, words: bytes, word_ends: bytes, places: bytes):
        self.first_row, self.doc_ids = first_row, doc_ids
        self.ends, self.word_ends = (np.frombuffer(x, "<i8") for x in (ends, word_ends))
        self.places = np.frombuffer(places, "<i4").astype(np.int64)
        self.number = {w: k for k, w in enumerate(words.split(b" "))} if words else {}

    def postings(self, number: int) -> np.ndarray:
        return self.places[self.word_ends[number - 1] if number else 0:self.word_ends[number]]

    def find(self, phrase: list[bytes], slack: int = 0) -> np.ndarray:
        """Places where the phrase starts, ascending.

        With ``slack`` a match by proximity is enough: every other word may be up
        to that many places from where the rarest word puts it.
        """
        numbers = [self.number.get(w) for w in phrase]
        if None in numbers:
            return np.zeros(0, np.int64)
        lists = sorted(((self.postings(n), k) for k, n in enumerate(numbers)), key=lambda x: len(x[0]))
        rarest, offset = lists[0]
        starts = rarest - offset
        for places, k in lists[1:]:
            at = np.searchsorted(places, starts + k - slack)
            near = at < len(places)
            near[near] = places[at[near]] <= starts[near] + k + slack
            starts = starts[near]
            if not len(starts):
                return starts
        starts = starts[starts >= 0]
        last = np.minimum(starts + len(phrase) - 1, self.ends[-1] - 1)
        return starts[np.searchsorted(self.ends, starts, "right") == np.searchsorted(self.ends, last, "right")]


def spans_of(shard: Shard, windows: list[list[bytes]], slack: int = 0) -> Iterator[tuple[int, int, int]]:
    """Number of the document in the shard, and first and last word of the stretches that occurring windows cover, overlapping ones joined."""
    found = [(s, s + len(w) - 1) for w in windows for s in shard.find(w, slack).tolist()]
    joined: list[list[int]] = []
    for first, last in sorted(found):
        k = int(np.searchsorted(shard.ends, first, "right"))
        if joined and joined[-1][0] == k and first <= joined[-1][2] + 1:
            joined[-1][2] = max(joined[-1][2], last)
        else:
            joined.append([k, first, last])
    for k, first, last in joined:
        start = int(shard.ends[k - 1]) if k else 0
        yield k, first - start, last - start


def windows_of(words: list[bytes], size: int) -> list[list[bytes]]:
    """All runs of ``size`` words; a shorter text is one window, one without words has none."""
    return [words[k:k + size] for k in range(max(1, len(words) - size + 1))] if words else []


def search(index: DataFrame, items: DataFrame, window: int = 10, slack: int = 0, block_bytes: int = 8_000_000) -> DataFrame:
    """Stretches of documents that match windows of the items: ``doc_id``, ``item_id``, ``first``, ``last`` word."""
    return _search(index, items, window, slack, block_bytes).drop("row")


def _search(index: DataFrame, items: DataFrame, window: int = 10, slack: int = 0, block_bytes: int = 8_000_000) -> DataFrame:
    """``search`` with the number of the document's row.

    Items are sent to the shards in blocks of at most ``block_bytes`` of text
    (or one item), each searched against the whole index, so no amount of items
    has to fit into a task.
    """
    path = work_dir(index.sparkSession, "phrase-matches")

    def look_up(block: list[tuple[str, bytes]]) -> None:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases = [(item, windows_of(words_of(text), window)) for item, text in block]
            for batch in batches:
                for row in batch.to_pylist():
                    shard = Shard(**row)
                    rows = [(shard.first_row + k, shard.doc_ids[k], item, first, last) for item, windows in phrases for k, first, last in spans_of(shard, windows, slack)]
                    if rows:
                        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["row", "doc_id", "item_id", "first", "last"])

        index.mapInArrow(run, SPAN_SCHEMA).write.mode("append").parquet(path)

    block, size = [], 0
    for item, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null").toLocalIterator():
        if block and size + len(text) > block_bytes:
            look_up(block)
            block, size = [], 0
        block.append((item, bytes(text)))
        size += len(text)
    look_up(block)
    return index.sparkSession.read.schema(SPAN_SCHEMA).parquet(path)


def document_lengths(index: DataFrame) -> DataFrame:
    """``row``, ``doc_id`` and ``n_words`` of every indexed document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, ids, ends in zip(*batch.columns):
                lengths = np.diff(np.frombuffer(ends.as_py(), "<i8"), prepend=0)
                yield pa.record_batch([pa.array(first_row.as_py() + np.arange(len(lengths))), ids.values, pa.array(lengths)], ["row", "doc_id", "n_words"])

    return index.select("first_row", "doc_ids", "ends").mapInArrow(run, "row long, doc_id long, n_words long")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document repeats windows of benchmark items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurring
    window), ``items`` (ids of items with occurring windows, sorted as strings)
    and ``contaminated``. Null texts have no words; items without words never
    occur; rows that repeat an ``item_id`` count as one item. Every document row is
    judged by its own text, also if its id is null or repeated. Other columns are
    ignored; an empty table gives an empty result.
    """
    index = write_once(build_index(docs), "phrase-index")
    spans = _search(index, items, window)
    merged = F.aggregate(
        F.array_sort(F.collect_list(F.struct("first", "last"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end")),
        lambda seen, x: F.struct(
            (seen.n + F.greatest(F.lit(0), x["last"] - F.greatest(x["first"] - 1, seen.end))).alias("n"), F.greatest(seen.end, x["last"]).alias("end")
        ),
        lambda seen: seen.n,
    )
    hits = spans.groupBy("row").agg(merged.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    return document_lengths(index).join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (F.col("n_hit").isNotNull()).alias("contaminated"),
    )
