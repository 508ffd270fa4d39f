"""Compress vectors to short codes with codebooks learnt by exact integer arithmetic.

A vector is cut into parts, and each part is replaced by the number of its
nearest codebook entry (product quantisation). The parts of each position are
sorted along a Hilbert curve and cut into flat blocks of neighbours. A block
stores the smallest box around its parts, and their sum. In every round the
distances between a box and the entries leave a short list of entries that can
be nearest to anything inside; a block with a list of one is assigned whole by its
stored sum, and the others compare their parts with the list only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachplan.llm.common import write_once

#: Components become ``floor(SCALE * x)``.
SCALE = 1024
#: Larger components could overflow 64-bit squared distances.
LARGEST = 65_536.0
#: Steps of the Hilbert curve's grid in each direction, as a power of two.
GRID_BITS = 4

PART_SCHEMA = "part int, place binary, row long, vec_id long, label int, ints binary"
BLOCK_SCHEMA = "part int, size int, low binary, high binary, total binary, ints binary, row array<long>, vec_id array<long>, label array<int>"
ASSIGNED_SCHEMA = "row long, vec_id long, label int, part int, entry int, distance long"


@dataclass
class Compressed:
    """``codes`` has ``vec_id``, ``label``, ``codes`` (an entry number for each part) and ``error``; ``codebooks`` the entries of each part."""

    codes: DataFrame
    codebooks: list[np.ndarray]


def hilbert_places(grid: np.ndarray, bits: int = GRID_BITS) -> list[bytes]:
    """Place of each grid point on a Hilbert curve, as bytes that sort in curve order (Skilling's transform)."""
    x = np.ascontiguousarray(grid.T.astype(np.int64))
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:
            high = (axis & q) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    x ^= turn
    planes = np.stack([(x >> b) & 1 for b in range(bits - 1, -1, -1)]).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(planes.reshape(-1, x.shape[1]).T, axis=1)]


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points and entries, one row per point."""
    reach = int(max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)))
    if points.shape[1] * (2 * reach) ** 2 < 2**53:  # whole numbers of this size are exact in floating point
        p, e = points.astype(np.float64), entries.astype(np.float64)
        return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)).astype(np.int64)
    return np.stack([((points - e) ** 2).sum(1) for e in entries], axis=1)


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Ascending numbers of the entries that may be nearest to some point of the box, ties included."""
    below, above = low - entries, entries - high
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(1)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(1)
    return np.flatnonzero(nearest <= farthest.min())


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _cuts(width: int, parts: int) -> list[int]:
    return [width * k // parts for k in range(parts + 1)]


def _usable(vector: str, width: int | None = None) -> Column:
    # A comparison with a null component is null, so such vectors are no more "all finite" than ones with NaN.
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    fits = F.size(vector) > 0 if width is None else F.size(vector) == width
    return F.col(vector).isNotNull() & fits & finite


def _floor_scaled(rows: np.ndarray) -> np.ndarray:
    if np.abs(rows).max(initial=0) > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST:g} have no exact 64-bit distances; scale the vectors first")
    return np.floor(rows * SCALE).astype(np.int64)


def _sorted_parts(vectors: DataFrame, cuts: list[int], low: np.ndarray, high: np.ndarray) -> DataFrame:
    """All parts of all vectors, in curve order within range partitions for each part position."""
    step = np.maximum(high - low, 1) / (1 << GRID_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ints = _floor_scaled(batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, cuts[-1]))
            grid = np.clip((ints - low) / step, 0, (1 << GRID_BITS) - 1).astype(np.int64)
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                places = hilbert_places(grid[:, a:b]) if b > a else [b""] * len(ints)
                rows = [r.astype("<i4").tobytes() for r in ints[:, a:b]]
                columns = [pa.array(np.full(len(ints), k, np.int32)), pa.array(places, pa.binary()), *batch.columns[1:], pa.array(rows, pa.binary())]
                yield pa.record_batch(columns, _names(PART_SCHEMA))

    parts = vectors.select("vector", "row", "vec_id", "label").mapInArrow(run, PART_SCHEMA)
    # Copies of one vector share a place; the row's own hash and id spread them over partitions.
    order = ["part", "place", "row", "vec_id"]
    n = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2)
    return parts.repartitionByRange(n, *order).sortWithinPartitions(*order)


def _blocks(parts: DataFrame, block: int) -> DataFrame:
    """Runs of up to ``block`` neighbours of one part position, with their box and sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column(0).to_numpy()
            runs = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            cuts = [a for start, end in zip(runs, runs[1:]) for a in range(start, end, block)] + [len(part)]
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                raw = b"".join(batch.column(5).slice(a, b - a).to_pylist())
                ints = np.frombuffer(raw, "<i4").reshape(b - a, -1).astype(np.int64)
                rows.append((int(part[a]), b - a, *(x.astype("<i8").tobytes() for x in (ints.min(0), ints.max(0), ints.sum(0))), raw))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int32()] + [pa.binary()] * 4)]
                lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), batch.column(k)) for k in (2, 3, 4)]
                yield pa.record_batch(columns + lists, _names(BLOCK_SCHEMA))

    return parts.mapInArrow(run, BLOCK_SCHEMA)


def _boxes(batch: pa.RecordBatch) -> Iterator[tuple]:
    for part, size, low, high, total, ints in zip(*(batch.column(k) for k in range(6))):
        yield part.as_py(), size.as_py(), *(np.frombuffer(x.as_py(), "<i8") for x in (low, high, total)), ints


def _points(ints: pa.Scalar, size: int) -> np.ndarray:
    return np.frombuffer(ints.as_py(), "<i4").reshape(size, -1).astype(np.int64)


def _round(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks moved to the floored means of the parts that are nearest to their entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in codebooks]  # the last column counts parts
        for batch in batches:
            for part, size, low, high, total, ints in _boxes(batch):
                near = shortlist(low, high, codebooks[part])
                if len(near) == 1:
                    sums[part][near[0]] += np.append(total, size)
                    continue
                points = _points(ints, size)
                chosen = near[squared_distances(points, codebooks[part][near]).argmin(1)]
                np.add.at(sums[part], chosen, np.hstack([points, np.ones((size, 1), np.int64)]))
        for part, s in enumerate(sums):
            used = np.flatnonzero(s[:, -1])
            if len(used):
                yield pa.record_batch([pa.array(np.full(len(used), part, np.int32)), pa.array(used.astype(np.int32)), pa.array(s[used].tolist(), pa.list_(pa.int64()))], ["part", "entry", "sums"])

    width = max(b.shape[1] for b in codebooks) + 1
    found = blocks.mapInArrow(run, "part int, entry int, sums array<long>").groupBy("part", "entry")
    moved = [b.copy() for b in codebooks]
    # At most one row for each codebook entry reaches this process.
    for part, entry, sums in found.agg(F.array(*[F.sum(F.get("sums", F.lit(k))) for k in range(width)])).collect():
        *total, count = sums[:codebooks[part].shape[1] + 1]
        moved[part][entry] = [t // count for t in total]
    return moved


def _assign(blocks: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Nearest entry and squared distance of every part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part, size, low, high, _, ints in _boxes(batch):
                near = shortlist(low, high, codebooks[part])
                distances = squared_distances(_points(ints, size), codebooks[part][near])
                best = distances.argmin(1)
                found.append((np.full(size, part), near[best], distances[np.arange(size), best]))
            if found:
                part, entry, distance = (np.concatenate(c) for c in zip(*found))
                columns = [*(batch.column(k).flatten() for k in (6, 7, 8)), pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(distance)]
                yield pa.record_batch(columns, _names(ASSIGNED_SCHEMA))

    return blocks.mapInArrow(run, ASSIGNED_SCHEMA)


def compress(vectors: DataFrame, vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4, block: int = 128) -> Compressed:
    """Learn codebooks from all vectors and encode every one.

    ``vectors`` has ``vec_id``, ``label`` and an array column; other columns are
    ignored. The codebooks start as the parts of the ``entries`` smallest ids and
    move ``rounds`` times to the floored means of the parts nearest to them; the
    lowest entry wins a tie, and an unused entry stays. ``error`` is the sum of a
    vector's squared distances after the last move.

    Left out are vectors that are null or empty, hold a null or non-finite
    component, or differ in length from the usable vector with the smallest id.
    Repeated rows each get their row. A null id sorts after all others. An empty
    table gives an empty result and no codebooks. A component beyond 65,536
    stops the job, since its distances would not be exact.
    """
    rows = vectors.select("vec_id", F.col("label").cast("int").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    first = rows.where(_usable("vector")).orderBy(F.col("vec_id").asc_nulls_last(), F.size("vector"), "vector").limit(entries).collect()
    if not first:
        return Compressed(rows.select("vec_id", "label", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")).limit(0), [])
    width = len(first[0].vector)
    if any(len(r.vector) != width for r in first):
        first = rows.where(_usable("vector", width)).orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    start = _floor_scaled(np.array([r.vector for r in first]))
    cuts = _cuts(width, parts)
    codebooks = [start[:, a:b] for a, b in zip(cuts, cuts[1:])]

    # Equal rows have equal codes, so a hash of the vector tells apart the rows that share an id.
    kept = rows.where(_usable("vector", width)).withColumn("row", F.xxhash64("vector"))
    blocks = write_once(_blocks(_sorted_parts(kept, cuts, start.min(0), start.max(0)), block), "vector-blocks")
    for _ in range(rounds):
        codebooks = _round(blocks, codebooks)

    of = lambda column, k: F.max(F.when(F.col("part") == k, F.col(column)))
    grouped = _assign(blocks, codebooks).groupBy("row", "vec_id", "label").agg(
        F.array(*[of("entry", k) for k in range(parts)]).alias("codes"),
        sum((of("distance", k) for k in range(1, parts)), of("distance", 0)).alias("error"),
        F.count(F.when(F.col("part") == 0, 1)).cast("int").alias("copies"),
    )
    copies = grouped.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return Compressed(copies.select("vec_id", "label", "codes", "error"), codebooks)


def codebooks_text(codebooks: list[np.ndarray]) -> str:
    """All components by part, entry and position, joined by commas."""
    return ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
