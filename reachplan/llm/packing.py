"""Packing of tokenised documents into training sequences of a fixed length.

Each task packs the documents it reads, one after the other, with a fixed number
of open sequences. They are found by their free space through a bitset: bit
``f`` is set while a sequence with ``f`` free places is open, so the tightest
one that still takes a piece is the lowest set bit at or above its length. When
one too many is open, the fullest closes. Memory doesn't depend on the input,
and no tokens are moved between machines.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.llm.tokens import id_bytes

PLACES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
END = (2).to_bytes(4, "little")
#: So many documents' ids are held in memory at a time.
DOCUMENTS = 500


class OpenSequences:
    """Best fit over at most ``most`` open sequences of ``size`` places."""

    def __init__(self, size: int, most: int, first_id: int = 0):
        self.size, self.most, self.next_id = size, most, first_id
        self.free = 0
        self.by_free: dict[int, list[int]] = defaultdict(list)
        self.open = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free &= ~(1 << free)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``length`` tokens."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.next_id
            self.next_id += 1
        if left := free - length:
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.size - free


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``DOCUMENTS``."""
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENTS):
            yield batch.slice(start, DOCUMENTS)


def cut(length: int, size: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be shorter than ``size``."""
    start, part = 0, length % size or min(length, size)
    while start < length:
        yield start, part
        start, part = start + part, size


def pack(docs: DataFrame, tokenizer_path: str, size: int = 1024, open_sequences: int = 512, with_ids: bool = False, task_bytes: int = 8_000_000) -> DataFrame:
    """Place every document in sequences of at most ``size`` tokens, one row per piece.

    A document is its token ids and a closing id 2; a null or empty text is the
    closing id alone. ``start`` counts the document's ids before the piece,
    ``offset`` the places before it in its sequence, and ``ids_crc32`` checks the
    piece's ids as little-endian unsigned 32-bit numbers. ``with_ids`` adds those
    ids as bytes. Repeated rows are packed each. Other columns are ignored; an
    empty table gives an empty result.

    Every task leaves some sequences partly empty. So small input partitions are
    merged, without moving their rows, until each has about ``task_bytes`` of text.
    """
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_bytes(tokenizer_path)
        sequences = OpenSequences(size, open_sequences, TaskContext.get().partitionId() << 36)
        for batch in in_parts(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + END
                for piece, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    own = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), *sequences.place(length), *[own] * with_ids))
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, *[pa.binary()] * with_ids]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)
            pa.default_memory_pool().release_unused()  # texts read before would stay in memory beside the next ones

    schema = PLACES + ", ids binary" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.coalesce(1 + total // task_bytes).mapInArrow(run, schema)
