"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's evidence comes from its own features and
those of the lines before and after it, and neighbouring states influence each
other. Forward-backward gives each line's probability of being good; a
document's score is their mean, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.llm.common import bounded_sample

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
DIGITS, MARKS = b"0123456789", b".,;:?'\"-()"
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in MARKS)
N_FEATURES = 10


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and lengths in bytes (at least 1) of a text's lines."""
    rows, sizes, seen = [], [], set()
    for line in text.split("\n"):
        raw, words = line.encode("utf-8", "replace"), line.split()
        n, k = max(1, len(raw)), max(1, len(words))
        share = lambda some: (len(raw) - len(raw.translate(None, some))) / n
        rows.append((
            1.0, min(np.log1p(k), 6) / 4, min(n / k, 40) / 10, 3 * share(UPPER), 5 * share(DIGITS), 5 * share(MARKS), 5 * share(SYMBOLS),
            len(set(words)) / k, sum(map(str.__eq__, words, words[1:])) / k, float(line in seen),
        ))
        sizes.append(n)
        seen.add(line)
    return np.array(rows), np.array(sizes, float)


def with_neighbours(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the previous and the next line of its document (zeros at the ends)."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    before[starts] = 0
    after[np.append(starts[1:], len(x)) - 1] = 0
    return np.hstack([x, before, after])


def marginals(good: np.ndarray, link: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being good, and expected transitions (2 x 2) over all documents.

    ``good`` is the log odds from the features and ``link`` the log weights of
    transitions. All documents advance together, longest first, so a step costs
    one operation for those that still have lines.
    """
    order = np.argsort(-counts, kind="stable")
    starts, counts = starts[order], counts[order]
    steps = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(steps), side="left")
    emit = np.exp(np.stack([-good, good], 1).clip(-60, 60) / 2)
    weight = np.exp(link)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    for t in range(steps):
        at = starts[:active[t]] + t
        value = emit[at] * (forward[at - 1] @ weight if t else 1)
        forward[at] = value / value.sum(1, keepdims=True)
    moves = np.zeros((2, 2))
    for t in range(steps - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        later = emit[at + 1] * backward[at + 1]
        joint = forward[at][:, :, None] * weight * later[:, None, :]
        moves += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        value = later @ weight.T
        backward[at] = value / value.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), moves


@dataclass
class QualityModel:
    weights: np.ndarray
    link: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Length-weighted mean probability of good lines, one value per text."""
        if not texts:
            return np.zeros(0)
        x, sizes = zip(*(line_features(t or "") for t in texts))
        counts = np.array([len(s) for s in sizes])
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        size = np.concatenate(sizes)
        good, _ = marginals(with_neighbours(np.concatenate(x), starts) @ self.weights, self.link, starts, counts)
        return np.add.reduceat(good * size, starts) / np.add.reduceat(size, starts)


def fit(features: list[np.ndarray], label: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> QualityModel:
    """Maximise the likelihood of the line states, each taken from its document's label."""
    counts = np.array([len(x) for x in features])
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    x, y = with_neighbours(np.concatenate(features), starts), np.repeat(label, counts).astype(float)
    line_weight = np.repeat(1 / counts, counts)  # each document counts once
    seen = np.array([[(counts - 1)[label == 0].sum(), 0], [0, (counts - 1)[label == 1].sum()]], float)
    params, width = np.zeros(x.shape[1] + 4), x.shape[1]
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        good, moves = marginals(x @ params[:width], params[width:].reshape(2, 2), starts, counts)
        slope = np.concatenate([x.T @ ((y - good) * line_weight) / len(counts), ((seen - moves) / max(1, counts.sum())).ravel()]) - penalty * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params = params + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return QualityModel(params[:width], params[width:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, per_label: int = 2500) -> QualityModel:
    """Learn from about ``per_label`` labelled documents of either ``quality`` value.

    Only line features of those documents reach the driver. Without labels all
    lines are as likely good as bad.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [line_features(t.as_py() or "")[0].astype("<f4").tobytes() for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.binary())], ["quality", "features"])

    known = bounded_sample(labels.select("doc_id", "quality").where("quality in (0, 1)"), "doc_id", "quality", per_label)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(F.col("quality").cast("long"), F.col("text").cast("string"))
    rows = sample.mapInArrow(run, "quality long, features binary").collect()
    if not rows:
        return QualityModel(np.zeros(3 * N_FEATURES), np.zeros((2, 2)))
    rows.sort()
    return fit([np.frombuffer(r.features, "<f4").reshape(-1, N_FEATURES).astype(float) for r in rows], np.array([r.quality for r in rows]))


def score(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 for a score of at least ``least``).

    Reads whole texts. A null text counts as an empty one, which is a single
    empty line. Other columns are ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                scores = model.scores(part.column(1).to_pylist())
                yield pa.record_batch([part.column(0), pa.array(scores), pa.array((scores >= least).astype(np.int32))], ["doc_id", "score", "predicted"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, score double, predicted int")
