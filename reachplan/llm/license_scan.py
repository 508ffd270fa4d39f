"""Find licence notices in documents, whole, in part or with small changes.

All phrases and licence texts go into one suffix automaton over words. A document
is streamed through it once, which gives at each word the longest run of words
that also stands in some licence. Long runs that follow each other in a document
and in one text in the same order are chained, and a chain that covers enough of
the text is reported with the part of the document it spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.llm.license_texts import PHRASES, TEMPLATES
from reachplan.llm.phrase_index import words_of

SPAN = pa.struct([("label", pa.string()), ("is_phrase", pa.bool_()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64())])
SCHEMA = "doc_id long, n_words long, spans array<struct<label string, is_phrase boolean, first long, last long, share double>>, best_share double"


@dataclass
class _State:
    length: int
    link: int = -1
    step: dict[bytes, int] = field(default_factory=dict)
    ends: list[tuple[int, int]] = field(default_factory=list)  # (text, place) of the last word of its runs


class SuffixAutomaton:
    """All runs of consecutive words of several texts."""

    def __init__(self, texts: Iterable[list[bytes]]):
        self.states, self.wholes = [_State(0)], []
        for number, words in enumerate(texts):
            at = 0
            for place, word in enumerate(words):
                at = self._append(at, word)
                self.states[at].ends.append((number, place))
            self.wholes.append(at)
        # A run also ends wherever the longer runs end of which it is the tail.
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            if state.link > 0:
                self.states[state.link].ends += state.ends

    def whole_texts(self) -> list[list[int]]:
        """For each state the texts that its longest run ends with."""
        found = [[] for _ in self.states]
        for number, at in enumerate(self.wholes):
            if at:
                found[at].append(number)
        for k in sorted(range(1, len(self.states)), key=lambda k: self.states[k].length):
            found[k] = found[k] + found[self.states[k].link]
        return found

    def _append(self, at: int, word: bytes) -> int:
        known = self.states[at].step.get(word)
        if known is not None:
            return known if self.states[known].length == self.states[at].length + 1 else self._split(at, word, known)
        new = len(self.states)
        self.states.append(_State(self.states[at].length + 1))
        while at >= 0 and word not in self.states[at].step:
            self.states[at].step[word] = new
            at = self.states[at].link
        if at < 0:
            self.states[new].link = 0
        else:
            known = self.states[at].step[word]
            exact = self.states[known].length == self.states[at].length + 1
            self.states[new].link = known if exact else self._split(at, word, known)
        return new

    def _split(self, at: int, word: bytes, known: int) -> int:
        """A state of its own for the shorter runs of ``known``, which have more places than the longer ones."""
        old, short = self.states[known], len(self.states)
        self.states.append(_State(self.states[at].length + 1, old.link, dict(old.step)))
        old.link = short
        while at >= 0 and self.states[at].step.get(word) == known:
            self.states[at].step[word] = short
            at = self.states[at].link
        return short


@dataclass
class Match:
    """A run that ``words`` share with a text: first word in both, and length."""

    place: int
    start: int
    length: int


def best_chains(matches: list[Match], gap: int) -> list[tuple[int, int, int]]:
    """First word, last word and number of matched words of disjoint chains, heaviest first.

    Matches chain if they follow each other in both the document and the text,
    at most ``gap`` words apart in the document. Overlaps count once.
    """
    matches = sorted(matches, key=lambda m: (m.place, m.start))
    weight, before = [m.length for m in matches], [-1] * len(matches)
    oldest = 0
    for k, m in enumerate(matches):
        while matches[oldest].place + matches[oldest].length + gap < m.place:
            oldest += 1
        for j in range(oldest, k):
            p = matches[j]
            ahead = min(m.place + m.length - p.place - p.length, m.start + m.length - p.start - p.length)
            if m.place > p.place and m.start > p.start and ahead > 0 and m.place <= p.place + p.length + gap:
                if weight[j] + min(ahead, m.length) > weight[k]:
                    weight[k], before[k] = weight[j] + min(ahead, m.length), j
    chains, used = [], [False] * len(matches)
    for k in sorted(range(len(matches)), key=lambda k: (-weight[k], k)):
        path, at = [], k
        while at >= 0 and not used[at]:
            path.append(at)
            at = before[at]
        if at < 0:  # a path that runs into an earlier chain is a worse version of it
            for j in path:
                used[j] = True
            chains.append((matches[path[-1]].place, max(matches[j].place + matches[j].length for j in path) - 1, weight[k]))
    return chains


class Scanner:
    """Licence phrases and texts, ready to read documents."""

    def __init__(self, phrases: Mapping[str, str], templates: list[tuple[str, str]], least_words: int, least_share: float, gap: int):
        self.texts = [(label, len(words_of(text.encode())), True) for text, label in phrases.items()]
        self.texts += [(label, len(words_of(text.encode())), False) for label, text in templates]
        words = [words_of(text.encode()) for text in [*phrases, *(t for _, t in templates)]]
        automaton = SuffixAutomaton(words)
        self.step, self.link = [s.step for s in automaton.states], [s.link for s in automaton.states]
        self.length = [s.length for s in automaton.states]
        #: For each state the text places where its runs end, with the next word and the run's length (0: the current one).
        self.ends = []
        for state in automaton.states:
            seen, found, size = set(), [], 0
            while state.length >= least_words:
                for text, end in state.ends:
                    if not self.texts[text][2] and (text, end) not in seen:
                        seen.add((text, end))
                        found.append((text, end, (words[text] + [None])[end + 1], size))
                state = automaton.states[state.link]
                size = state.length
            self.ends.append(found)
        self.whole = [[n for n in numbers if self.texts[n][2]] for numbers in automaton.whole_texts()]
        self.least_words, self.least_share, self.gap = least_words, least_share, gap

    def scan(self, words: list[bytes]) -> tuple[list[tuple], float]:
        """Spans as (label, is phrase, first, last, share), and the largest share of any text found."""
        step, link, whole, least = self.step, self.link, self.whole, self.least_words
        spans, matches, state, length = [], {}, 0, 0
        for place, word in enumerate([*words, b""]):  # no text has an empty word, so it ends the last run
            to = step[state].get(word)
            if length >= least:
                for text, end, following, size in self.ends[state]:
                    if following != word:
                        size = size or length
                        matches.setdefault(text, []).append(Match(place - size, end - size + 1, size))
            if to is None:
                if not state:
                    continue
                while to is None and state:
                    state = link[state]
                    to = step[state].get(word)
                length = self.length[state]
                if to is None:
                    continue
            state, length = to, length + 1
            for text in whole[state]:
                label, size, _ = self.texts[text]
                if size <= length:
                    spans.append((label, True, place - size + 1, place, 1.0))
        best = 1.0 if spans else 0.0
        for text, found in matches.items():
            label, size, _ = self.texts[text]
            for first, last, covered in best_chains(found, self.gap):
                best = max(best, share := min(covered / size, 1.0))
                if share >= self.least_share:
                    spans.append((label, False, first, last, share))
        return sorted(spans, key=lambda s: (s[2], s[3], s[0])), best


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES, least_words: int = 3, least_share: float = 0.75, gap: int = 8
) -> DataFrame:
    """Licence spans of every document: ``doc_id``, ``n_words``, ``spans`` and ``best_share``.

    A span has a ``label``, its ``first`` and ``last`` word, the ``share`` of the
    licence text it covers, and ``is_phrase`` for a phrase that stands there
    whole. A licence text is reported if runs of ``least_words`` words or more, at
    most ``gap`` words apart, cover ``least_share`` of it. ``best_share`` is the
    largest share found, reported or not. Each row is read by itself, so repeated
    rows and ids each keep theirs; null and empty texts have no words and no
    spans. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, templates, least_words, least_share, gap)
        names = ("label", "is_phrase", "first", "last", "share")
        for batch in batches:
            counts, spans, shares = [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                found, best = scanner.scan(words)
                counts.append(len(words))
                spans.append([dict(zip(names, s)) for s in found])
                shares.append(best)
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(spans, pa.list_(SPAN)), pa.array(shares, pa.float64())],
                ["doc_id", "n_words", "spans", "best_share"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SCHEMA)
