"""Language identification with segmentation-marginalised unigram models.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, found
by a forward pass over its characters, so it doesn't hang on one segmentation.
A text's score for a language is the product over its words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.llm.common import Memo, bounded_sample

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
#: Added to each piece's count, and the probability of a character outside the vocabulary.
SMOOTHING, UNKNOWN = 0.1, 1e-7
#: Up to this length a word's probability can't become too small for a double.
SHORT = 30
#: Words whose scores a task remembers.
REMEMBERED = 500_000


@dataclass
class LanguageModel:
    """Languages in a fixed order and, for each piece, its probability in each of them."""

    languages: list[str]
    pieces: dict[str, tuple[float, ...]]

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)
        self.number = {piece: k for k, piece in enumerate(self.pieces)}
        unknown = [(UNKNOWN,) * len(self.languages)]
        self.shares = np.array([*self.pieces.values(), *unknown]).reshape(len(self.pieces) + 1, len(self.languages))

    def words(self, words: list[str]) -> np.ndarray:
        """``word`` of many words at once: all of them advance by one character in each step."""
        out = np.empty((len(words), len(self.languages)))
        short = [k for k, w in enumerate(words) if len(w) <= SHORT]
        get, longest, unknown = self.number.get, self.longest, len(self.pieces)
        steps: list[tuple[list[int], list[int], list[int]]] = [([], [], []) for _ in range(SHORT + 2)]
        for row, k in enumerate(short):
            text = "▁" + words[k]
            for end in range(1, len(text) + 1):
                rows, starts, pieces = steps[end]
                for start in range(max(0, end - longest), end):
                    piece = get(text[start:end])
                    if piece is not None or start == end - 1:
                        rows.append(row)
                        starts.append(start)
                        pieces.append(unknown if piece is None else piece)
        forward = np.zeros((SHORT + 2, len(short), len(self.languages)))
        forward[0] = 1
        for end, (rows, starts, pieces) in enumerate(steps):
            np.add.at(forward[end], rows, forward[starts, rows] * self.shares[pieces]) if rows else None
        ends = np.array([len(words[k]) + 1 for k in short], np.int64)
        out[short] = np.log(forward[ends, np.arange(len(short))])
        for k in set(range(len(words))).difference(short):
            out[k] = self.word(words[k])
        return out

    def word(self, word: str) -> tuple[float, ...]:
        """Log probability of a word in each language, summed over all segmentations."""
        text, get, longest = "▁" + word, self.pieces.get, self.longest
        none = (0.0,) * len(self.languages)
        unknown = (UNKNOWN,) * len(self.languages)
        forward, scale = [(1.0,) * len(self.languages)], 0.0  # the last positions only
        for end in range(1, len(text) + 1):
            total = none
            for back in range(1, len(forward) + 1):
                piece = get(text[end - back:end]) or (unknown if back == 1 else None)
                if piece:
                    total = [t + f * p for t, f, p in zip(total, forward[-back], piece)]
            forward = [*forward[-longest + 1:], total] if longest > 1 else [total]
            if max(total) < 1e-100:
                forward = [[x * 1e100 for x in f] for f in forward]
                scale -= 100 * math.log(10)
        return tuple(math.log(max(x, 1e-300)) + scale for x in forward[-1])


def train(docs: DataFrame, model_path: str, per_language: int = 1500) -> LanguageModel:
    """Estimate piece probabilities from ``text`` and non-null ``lang``.

    Reads about ``per_language`` documents of each language. Only the counts of
    vocabulary pieces reach the driver, so their number is bounded by the
    vocabulary times the languages.
    """
    from sentencepiece import SentencePieceProcessor

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_file=model_path)
        cut = Memo(lambda word: model.encode(word, out_type=str))
        counts: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for word in WORD.findall(text.as_py().lower()):
                    counts.update((lang, piece) for piece in cut[word])
        langs, pieces = zip(*counts) if counts else ((), ())
        yield pa.record_batch([pa.array(langs, pa.string()), pa.array(pieces, pa.string()), pa.array(counts.values(), pa.int64())], ["lang", "piece", "n"])

    labelled = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = bounded_sample(labelled, "doc_id", "lang", per_language).select("lang", "text")
    found = sample.mapInArrow(run, "lang string, piece string, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    rows = found.collect()
    languages = sorted({r.lang for r in rows})
    vocabulary = SentencePieceProcessor(model_file=model_path)
    names = [vocabulary.id_to_piece(k) for k in range(vocabulary.get_piece_size())]
    names = [p for p in names if WORD.fullmatch(p.lstrip("▁") or "a") and p == p.lower() and "▁" not in p[1:]]
    place, counts = {p: k for k, p in enumerate(names)}, np.full((len(names), len(languages)), SMOOTHING)
    for r in rows:
        if r.piece in place:
            counts[place[r.piece], languages.index(r.lang)] += r.n
    shares = counts / counts.sum(0)
    return LanguageModel(languages, dict(zip(names, map(tuple, shares.tolist()))))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the predicted language's posterior under equal priors.

    Reads whole texts and nothing else. A null text and one without a letter are
    ``und`` with score 0, and so is every text if the model knows no language.
    Of languages that tie, the first by name is taken.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, int] = {}
        table = np.empty((0, len(model.languages)))

        def look_up(lists: list[list[str]]) -> None:
            """Make sure that ``table`` has a row for every word of these texts."""
            nonlocal table
            words = set().union(*lists)
            if len(places) + len(words.difference(places)) > len(table):
                places.clear()
                table = np.empty((max(REMEMBERED, len(words)), len(model.languages)))
            new = sorted(words.difference(places))
            table[len(places):len(places) + len(new)] = model.words(new)
            places.update(zip(new, range(len(places), len(places) + len(new))))

        for batch in batches:
            langs, scores = [], []
            for k in range(0, batch.num_rows, 256):
                lists = [WORD.findall((t.as_py() or "").lower()) if model.languages else [] for t in batch.column(1).slice(k, 256)]
                look_up(lists)
                for words in lists:
                    lang, score = UNDETERMINED, 0.0
                    if any(c.isalpha() for word in words for c in word):  # signs such as ½ make words too
                        likely = table[np.fromiter(map(places.__getitem__, words), np.int64, len(words))].sum(0)
                        best = int(likely.argmax())
                        lang, score = model.languages[best], float(1 / np.exp(likely - likely[best]).sum())
                    langs.append(lang)
                    scores.append(score)
            yield pa.record_batch([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")
