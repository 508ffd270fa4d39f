"""Toxicity severity by cumulative-link ordinal regression on counts of marked words.

The model gives a text one number, the weighted count of its marked words, and
compares it with an ascending row of thresholds. All thresholds share the
weights: P(grade > k) = sigmoid(weights . counts - threshold[k]). The expected
severity is the sum of these probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.llm.common import Memo, bounded_sample

WORD = re.compile(r"[^\W_]+")
STEM = 4


@dataclass
class SeverityModel:
    weights: dict[str, float] = field(default_factory=dict)
    thresholds: tuple[float, ...] = ()
    #: Probability of any toxicity from which a text is called toxic.
    least: float = 0.5

    def __post_init__(self):
        self.of_word = Memo(self._weight)

    def _weight(self, word: str) -> float:
        return next((self.weights[s] for s in beginnings(word) if s in self.weights), 0.0)

    def above(self, text: str | None) -> np.ndarray:
        """Probability that the grade is above 0, above 1 and so on."""
        total = sum(map(self.of_word.__getitem__, WORD.findall((text or "").lower())))
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - total, -500, 500)))


def beginnings(word: str) -> list[str]:
    """The word and its beginnings of at least ``STEM`` letters, so that inflected forms share a feature."""
    return [word, *(word[:k] for k in range(STEM, len(word)))]


def marked_stems(texts: list[str], toxic: np.ndarray, most: int = 1000, least_share: float = 0.03) -> list[str]:
    """Beginnings of words that toxic texts hold far more often than others (z of at least 5), strongest first.

    One must occur in ``least_share`` of the toxic texts, so that the copies of
    one text don't mark all of its words. None is a beginning of another.
    """
    seen = [Counter(), Counter()]
    of = Memo(beginnings)
    for text, bad in zip(texts, toxic):
        seen[int(bad)].update({s for word in set(WORD.findall(text.lower())) for s in of[word]})
    n1, n0 = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    least, z = max(3, least_share * n1), {}
    for stem, k in seen[1].items():
        if k >= least:
            share = (k + seen[0][stem]) / (n1 + n0)
            z[stem] = (k / n1 - seen[0][stem] / n0) / max(1e-12, share * (1 - share) * (1 / n1 + 1 / n0)) ** 0.5
    chosen: list[str] = []
    for stem in sorted((s for s in z if z[s] >= 5), key=lambda s: (-z[s], -len(s), s)):
        if len(chosen) < most and not any(c.startswith(stem) or stem.startswith(c) for c in chosen):
            chosen.append(stem)
    return chosen


def counts_of(texts: list[str], stems: list[str]) -> np.ndarray:
    place, out = {s: k for k, s in enumerate(stems)}, np.zeros((len(texts), len(stems)))
    at = Memo(lambda word: next((place[s] for s in beginnings(word) if s in place), -1))
    for row, text in zip(out, texts):
        for word, n in Counter(WORD.findall(text.lower())).items():
            if (k := at[word]) >= 0:
                row[k] += n
    return out


def fit_ordinal(x: np.ndarray, grade: np.ndarray, grades: int, penalty: float = 1.0, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that maximise the penalised likelihood of the grades."""
    weights, first, gaps = np.zeros(x.shape[1]), np.array([1.0]), np.zeros(max(0, grades - 2))
    params = np.concatenate([weights, first, gaps])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    n, m = x.shape
    sigmoid = lambda v: 1 / (1 + np.exp(-np.clip(v, -40, 40)))
    for step in range(1, steps + 1):
        ends = params[m] + np.concatenate([[0.0], np.cumsum(np.exp(params[m + 1:]))])
        ends = np.concatenate([[-40.0], ends, [40.0]])  # a grade lies between two of them
        total = x @ params[:m]
        low, high = sigmoid(ends[grade] - total), sigmoid(ends[grade + 1] - total)
        p = np.maximum(high - low, 1e-12)
        d_low, d_high = -low * (1 - low) / p, high * (1 - high) / p
        d_ends = np.bincount(grade, d_low, grades + 1) + np.bincount(grade + 1, d_high, grades + 1)
        d_ends = d_ends[1:grades]
        slope = np.empty_like(params)
        slope[:m] = -x.T @ (d_low + d_high) / n - penalty * params[:m] / n
        slope[m] = d_ends.sum() / n
        slope[m + 1:] = np.exp(params[m + 1:]) * np.cumsum(d_ends[::-1])[::-1][1:] / n
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params = params + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return params[:m], params[m] + np.concatenate([[0.0], np.cumsum(np.exp(params[m + 1:]))])


def best_cut(odds: np.ndarray, toxic: np.ndarray) -> float:
    """Probability from which calling a text toxic gives the best F1 on these texts."""
    order = np.argsort(-odds, kind="stable")
    odds, right = odds[order], np.cumsum(toxic[order])
    ends = np.append(odds[1:] < odds[:-1], True)  # equal odds fall on the same side
    f1 = np.where(ends, 2 * right / (np.arange(1, len(odds) + 1) + toxic.sum()), 0)
    k = int(f1.argmax())
    middle = (odds[k] + odds[min(k + 1, len(odds) - 1)]) / 2
    return float(1 / (1 + np.exp(-middle)))


def train(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> SeverityModel:
    """Learn from about ``per_label`` labelled documents of either ``toxic`` value.

    The labels only say whether a text is toxic. Grade 0 is not toxic; toxic
    texts are graded 1 or 2 by whether they hold more marked words than the
    median toxic text. Without toxic labels every text gets severity 0.
    """
    known = bounded_sample(labels.select("doc_id", "toxic").where("toxic in (0, 1)"), "doc_id", "toxic", per_label)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(known), "doc_id").select("text", "toxic").collect()
    rows = sorted(set(rows))
    texts, toxic = [r.text for r in rows], np.array([r.toxic for r in rows], bool)
    stems = marked_stems(texts, toxic) if toxic.any() else []
    if not stems:
        return SeverityModel()
    x = counts_of(texts, stems)
    hits = x.sum(1)
    grade = np.where(toxic, 1 + (hits > np.median(hits[toxic])), 0)
    weights, thresholds = fit_ordinal(x, grade, 3)
    return SeverityModel(
        {w: float(v) for w, v in zip(stems, weights)}, tuple(map(float, thresholds)), best_cut(x @ weights - thresholds[0], toxic)
    )


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade), ``p_toxic`` and ``toxic`` (``p_toxic`` of at least the model's cut).

    Reads whole texts. A null or empty text has no words and gets the model's
    value for none. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = [model.above(t.as_py()) for t in batch.column(1)]
            first = [float(a[0]) if len(a) else 0.0 for a in above]
            columns = [batch.column(0), pa.array([float(a.sum()) for a in above], pa.float64()), pa.array(first, pa.float64()), pa.array([p >= model.least for p in first], pa.bool_())]
            yield pa.record_batch(columns, ["doc_id", "severity", "p_toxic", "toxic"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, severity double, p_toxic double, toxic boolean")
