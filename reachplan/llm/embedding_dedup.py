"""Exact pairs of near-equal vectors by dual traversal of cover trees.

On the unit sphere a cosine is a distance, so the triangle inequality holds. A
cover tree has nested levels of centres whose radii halve from level to level;
every node knows the distance to the farthest vector below it. Two nodes farther
apart than both radii and the threshold together can't hold a close pair, and
everything below them is skipped.

The first level is shared by all machines: centres from a bounded sample divide
the vectors into cells, and a cell into blocks that fit a task. Only pairs of
cells that survive the bound meet, block by block, and each meeting descends the
two blocks' trees together. Each block's tree is built once and stored with it.
What a meeting returns is a count of links and one
link to connect each vector to its group, never the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.llm.common import local_roots, write_once
from reachplan.llm.components import connected_components

#: Allows for rounding in a distance bound; the cosine decides.
SLACK = 1e-6
#: So many blocks are dealt to a part; a task holds the meetings of two parts.
TOGETHER = 5


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


@dataclass
class Level:
    """Centres (rows of the vectors), how far the vectors below each reach, and their parents one level up."""

    centre: np.ndarray
    reach: np.ndarray
    parent: np.ndarray


def cover_tree(x: np.ndarray, levels: int = 4) -> list[Level]:
    """Levels of radius 1, 1/2, 1/4 and so on, and the vectors themselves as the last.

    A level on which most vectors would be their own centres prunes next to
    nothing, so the vectors follow at once.
    """
    n = len(x)
    home = np.zeros(n, np.int64)  # each vector's node on the level above
    out = [Level(np.zeros(1, np.int64), distances(x[:1], x).max(1), np.zeros(1, np.int64))]
    for radius in 0.5 ** np.arange(levels):
        centre, parent, reach, new = [], [], [], np.full(n, -1)
        for node in range(len(out[-1].centre)):
            left = np.flatnonzero(home == node)
            first = left[left == out[-1].centre[node]]  # nested: a centre stays one
            while len(left):
                if len(centre) > n / 2:
                    return [*out, Level(np.arange(n), np.zeros(n), home)]
                c = int(first[0]) if len(first) else int(left[0])
                first = first[:0]
                far = distances(x[c:c + 1], x[left])[0]
                near = far <= radius
                near[left == c] = True
                new[left[near]] = len(centre)
                centre.append(c)
                parent.append(node)
                reach.append(far[near].max())
                left = left[~near]
        out.append(Level(np.array(centre), np.array(reach), np.array(parent)))
        home = new
    return [*out, Level(np.arange(n), np.zeros(n), home)]


def stored(tree: list[Level]) -> list[bytes]:
    return [part.tobytes() for level in tree for part in (level.centre, level.reach, level.parent)]


def restored(parts: list[bytes]) -> list[Level]:
    return [Level(np.frombuffer(c, np.int64), np.frombuffer(r, np.float64), np.frombuffer(p, np.int64)) for c, r, p in zip(*[iter(parts)] * 3)]


def close_pairs(x: np.ndarray, a: list[Level], y: np.ndarray, b: list[Level], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs with a cosine of at least ``least``, by descending both trees together."""
    most = np.sqrt(2 - 2 * least) + SLACK
    depth = max(len(a), len(b))
    a, b = ([*t[:-1], *[Level(t[-2].centre, t[-2].reach, np.arange(len(t[-2].centre)))] * (depth - len(t)), t[-1]] for t in (a, b))
    alive = np.ones((1, 1), bool)
    for k, (p, q) in enumerate(zip(a, b)):
        alive = alive[np.ix_(p.parent, q.parent)]
        rows, columns = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        if not len(rows):
            return rows, rows
        near = x[p.centre[rows]] @ y[q.centre[columns]].T
        if k < depth - 1:
            near = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * near)) <= most + p.reach[rows][:, None] + q.reach[columns]
        else:
            near = near >= least
        if alive.all():
            alive = near
        else:
            near &= alive[np.ix_(rows, columns)]
            alive = np.zeros_like(alive)
            alive[np.ix_(rows, columns)] = near
    return np.divmod(np.flatnonzero(alive), alive.shape[1])


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, block: int = 2048, centres: int = 256) -> DataFrame:
    """Links between vectors with a cosine of at least ``least``, summed up per vector.

    Takes ``vec_id`` and ``embedding``; returns ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest ``vec_id`` reachable
    by links, itself included) and ``kept`` (whether that is its own). Null and
    zero vectors and those with null or non-finite components link with nothing,
    nor do vectors of different lengths. Equal vectors are compared once. Other
    columns are ignored; an empty table gives an empty result.
    """
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    usable = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0), F.lit(False))
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    kind = "<f4" if single else "<f8"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding") if single else F.col("embedding").cast("array<double>"))
    # Equal vectors are found by 128 bits of hashes, so that a vector itself is shuffled only once here.
    same = ["hash0", "hash1"]
    hashes = [F.when(usable, F.xxhash64(F.lit(k), "embedding")).alias(c) for k, c in enumerate(same)]
    good = rows.where(usable).select("vec_id", "embedding", *hashes)
    classes = write_once(good.groupBy(*same).agg(F.first("embedding").alias("embedding"), F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-classes")

    sample = classes.orderBy(F.xxhash64("node")).limit(centres).select("embedding").collect()
    by_length: dict[int, list] = {}
    for r in sample:
        by_length.setdefault(len(r.embedding), []).append(r.embedding)
    first = {n: unit(np.array(v)) for n, v in by_length.items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.asarray(batch.column(0).value_lengths())
            for n in np.unique(size):
                part = batch.filter(pa.array(size == n))
                given = part.column(0).flatten().to_numpy().reshape(-1, n)
                x = unit(given)
                far = distances(x, first[n]) if n in first else np.zeros((len(x), 1))
                cell = far.argmin(1)
                yield pa.record_batch(
                    [part.column(1), part.column(2), pa.array(np.full(len(x), n, np.int32)), pa.array(cell.astype(np.int32)),
                     pa.array(far[np.arange(len(x)), cell] if n in first else np.full(len(x), 2.0)), pa.array([r.tobytes() for r in given], pa.binary())],
                    ["node", "copies", "size", "cell", "far", "vector"])

    placed = write_once(classes.select("embedding", "node", "copies").mapInArrow(
        assign, "node long, copies long, size int, cell int, far double, vector binary"), "vector-cells")
    cells = placed.groupBy("size", "cell").agg(F.count("*").alias("n"), F.max("far").alias("reach")).collect()

    # Cells are joined into blocks of a task's size, near ones together; a cell larger than that is cut.
    most, group, meets = float(np.sqrt(2 - 2 * least)) + SLACK, {}, []
    for size in sorted({r["size"] for r in cells}):
        own = sorted((r for r in cells if r["size"] == size), key=lambda r: r.cell)
        names: list[tuple[str, list]] = []
        for r in own:
            parts = -(-r.n // block)
            if parts == 1 and names and sum(x.n for x in names[-1][1]) + r.n <= block:
                names[-1][1].append(r)
            else:
                names.append((f"{size}-{r.cell}", [r]))
            group[size, r.cell] = (names[-1][0], parts)
        centre = first.get(size)
        for i, (a, in_a) in enumerate(names):
            for b, in_b in names[i:]:
                if a == b or centre is None or any(
                    distances(centre[p.cell][None], centre[q.cell][None])[0, 0] <= p.reach + q.reach + most for p in in_a for q in in_b
                ):
                    meets.append((a, b))
    if not cells:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    spark = vectors.sparkSession
    unpacked = lambda held, n: unit(np.frombuffer(held, kind).reshape(n, -1))
    names = spark.createDataFrame([(s, c, *v) for (s, c), v in group.items()], "size int, cell int, name string, parts int")

    held = ["nodes", "copies", "vectors", "tree"]

    def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node")
        vectors = b"".join(part["vector"])
        tree = stored(cover_tree(unpacked(vectors, len(part))))
        columns = part["node"].to_numpy("<i8").tobytes(), part["copies"].to_numpy("<i8").tobytes(), vectors, tree
        return pd.DataFrame([(key[0], *columns)], columns=["block", *held])

    named = placed.join(F.broadcast(names), ["size", "cell"]).withColumn("block", F.concat("name", F.lit("/"), F.pmod(F.xxhash64("node"), F.col("parts"))))
    blocks = write_once(named.select("block", "node", "copies", "vector").groupBy("block").applyInPandas(
        pack, "block string, nodes binary, copies binary, vectors binary, tree array<binary>"), "vector-blocks")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                same = r["a"] == r["b"]
                nodes, copies = ([np.frombuffer(r[f"{c}_{s}"], "<i8") for s in "ab"] for c in ("nodes", "copies"))
                x, y = (unpacked(r[f"vectors_{s}"], len(m)) for s, m in zip("ab", nodes))
                i, j = close_pairs(x, restored(r["tree_a"]), y, restored(r["tree_b"]), least)
                if same:
                    i, j = i[i < j], j[i < j]
                node, count = np.concatenate(nodes), np.concatenate(copies)
                j = j if same else j + len(x)
                links = np.bincount(i, count[j], len(node)) + np.bincount(j, count[i], len(node))
                root = local_roots(len(node), i, j)
                at = np.flatnonzero(links)
                yield pa.record_batch([pa.array(node[at]), pa.array(node[root[at]]), pa.array(links[at].astype(np.int64))], ["node", "to", "links"])

    # Only pairs of cells, whose number is bounded, come from here. Blocks are dealt out once, and
    # each task reads two of the parts, so disk holds every block once and not once for each meeting.
    mates: dict[str, list[str]] = {}
    for a, b in meets:
        mates.setdefault(a, []).append(b)
    mates_of = spark.createDataFrame(list(mates.items()), "name string, mates array<string>")
    dealt = blocks.withColumn("name", F.substring_index("block", "/", 1)).join(F.broadcast(mates_of), "name")
    dealt = dealt.repartition(-(-sum({name: parts for name, parts in group.values()}.values()) // TOGETHER))
    side = lambda s: dealt.select(*[F.col(c).alias(f"{c}_{s}") for c in ("name", "mates", *held)], F.col("block").alias(s))
    meeting = F.array_contains("mates_a", F.col("name_b")) & ((F.col("name_a") != F.col("name_b")) | (F.col("a") <= F.col("b")))
    pairs = side("a").hint("shuffle_replicate_nl").join(side("b"), meeting).select("a", "b", *[f"{c}_{s}" for c in held for s in "ab"])
    found = write_once(pairs.mapInArrow(meet, "node long, to long, links long"), "vector-links")
    roots = connected_components(found.select("node", "to"), "node", "to")
    summed = classes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    return rows.select("vec_id", *hashes).join(write_once(summed, "vector-groups"), same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), (c := F.coalesce("component_id", "vec_id")).alias("component_id"),
        (c == F.col("vec_id")).alias("kept"))
