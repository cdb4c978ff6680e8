"""Toxicity from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: look-alike letters of other scripts, full-width forms and
the digits and signs that stand for letters become one plain letter each. Terms are
whole words or word beginnings with a weight learned from labelled texts. A match
inside an exception phrase does not count. The sum of weights, alone and against
the length of the text, gives the probability through a logistic curve.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .line_quality import fit_curve, labelled_sample

# Cyrillic and Greek letters that look like Latin ones, each above its Latin letter.
_ALIKE = ("аеорсухіјѕԁһкмтвнαεορτυνικ", "aeopcyxijsdhkmtbhaeoptuvik")
# Digits and signs read as letters. l, 1, | and ! look the same and all become i.
_SIGNS = ("0134579@$!|l", "oieastgasiii")
_FOLD = {ord(a): b for a, b in zip(*_ALIKE)} | {ord(a): b for a, b in zip(*_SIGNS)} | {0xFF01 + k: chr(0x21 + k).lower() for k in range(94)}
_FOLD |= {ord(wide): _FOLD.get(ord(plain), plain) for wide, plain in ((chr(0xFF01 + k), chr(0x21 + k).lower()) for k in range(94))}
_FOLD |= {0x200B: None, 0x200C: None, 0x200D: None, 0xAD: None}
_WORD = re.compile(r"[^\W_]+")

#: Ordinary phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bag", "clown fish", "pond scum", "dumb bell", "stupid simple")


def fold(text: str) -> str:
    return text.lower().translate(_FOLD)


@dataclass
class Lexicon:
    """Terms with weights; a term that ends in a space is a whole word, any other a word's beginning."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.5, -3.0]))

    def __getstate__(self):
        return {k: getattr(self, k) for k in ("weights", "exceptions", "curve")}

    @property
    def automaton(self):
        if "_automaton" not in self.__dict__:
            found = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                found.add_word(term.strip(), (len(term.strip()), weight, term.endswith(" ")))
            for phrase in map(fold, self.exceptions):
                found.add_word(phrase, (len(phrase), 0.0, True))
            if len(found):
                found.make_automaton()
            self._automaton = found
        return self._automaton

    def matches(self, text: str) -> list[tuple[int, int, float]]:
        """(begin, end, weight) of every counted term in the folded text, the heaviest per word."""
        if not len(self.automaton):
            return []
        best: dict[int, tuple[int, int, float]] = {}
        allowed: list[tuple[int, int]] = []
        for last, (size, weight, whole) in self.automaton.iter(text):
            begin, end = last - size + 1, last + 1
            if (begin and text[begin - 1].isalnum()) or (whole and end < len(text) and text[end].isalnum()):
                continue
            if not weight:
                allowed.append((begin, end))
            elif begin not in best or best[begin][2] < weight:
                best[begin] = (begin, end, weight)
        begins = sorted(allowed)
        reach = list(accumulate((end for _, end in begins), max))
        covered = lambda begin, end: (k := bisect_right(begins, (begin, math.inf))) and end <= reach[k - 1]
        return [m for m in best.values() if not covered(m[0], m[1])]

    def evidence(self, text: str | None) -> tuple[float, float]:
        """Logarithms of the summed weights: as they are, and per hundred words."""
        text = text or ""
        total = sum(weight for _, _, weight in self.matches(fold(text)))
        return math.log1p(total), math.log1p(100 * total / (text.count(" ") + text.count("\n") + 1))

    def score(self, text: str | None) -> float:
        a, b, constant = self.curve
        x, y = self.evidence(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a * x + b * y + constant))))


def _terms(text: str) -> set[str]:
    words = set(_WORD.findall(fold(text)))
    return {w + " " for w in words} | {w[:k] for w in words for k in range(4, 8) if len(w) > k}


def _chosen(counts: list, toxic: int, clean: int) -> dict[str, float]:
    """Terms far more common in toxic texts.

    Of a term and its longer forms the longest stays that still covers nine tenths
    of the same toxic texts; forms of a term that stayed are left out.
    """
    held = {term: t for term, t, _ in counts}
    covered = {term[:k] for term, t in held.items() for k in range(4, len(term)) if t >= 0.9 * held.get(term[:k], math.inf)}
    weights: dict[str, float] = {}
    for term, t, c in sorted(counts, key=lambda row: (len(row[0]), row[0])):
        odds = math.log((t + 0.5) / (toxic + 1) * (clean + 1) / (c + 0.5))
        if odds > 3 and term not in covered and not any(term[:k] in weights for k in range(4, len(term))):
            weights[term] = odds
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, keep, id_col: str = "doc_id", text_col: str = "text", label: str = "toxic",
                   sample_rows: int = 12_000, sample_bytes: int = 400_000_000, least_texts: int = 5) -> Lexicon:
    """A lexicon and its curve from at most ``sample_rows`` labelled ids and ``sample_bytes``
    of text, equal texts counted once.

    Terms in at least ``least_texts`` toxic texts compete.
    Without toxic examples the lexicon is empty.
    """
    sample = labelled_sample(docs, labels, label, keep, id_col, text_col, sample_rows, sample_bytes).dropDuplicates()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, y in zip(batch.column("text").to_pylist(), batch.column("y").to_pylist()):
                seen[y].update(_terms(text or ""))
                seen[y][""] += 1
        terms = list(seen[0] | seen[1])
        yield pa.record_batch([pa.array(terms, pa.string()), pa.array([seen[1][t] for t in terms], pa.int64()), pa.array([seen[0][t] for t in terms], pa.int64())], names=["term", "toxic", "clean"])

    counts = sample.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = [tuple(r) for r in counts.where((F.col("toxic") >= least_texts) & (F.col("clean") * 10 <= F.col("toxic")) | (F.col("term") == "")).collect()]
    totals = next(((t, c) for term, t, c in counts if term == ""), (0, 0))
    lexicon = Lexicon(_chosen([row for row in counts if row[0]], *totals))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([lexicon.evidence(t) for t in batch.column("text").to_pylist()]).reshape(-1, 2)
            yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column("y")], names=["a", "b", "y"])

    rows = np.array(sorted(map(tuple, sample.mapInArrow(weigh, "a double, b double, y int").collect())), float).reshape(-1, 3)
    if len(set(rows[:, 2])) > 1:
        lexicon.curve = fit_curve(rows[:, :2], rows[:, 2])
    return lexicon


def toxic_probability(text: Column, lexicon: Lexicon) -> Column:
    """The probability, 0 to 1, that a whole text is toxic.

    Null and empty texts match nothing and get the lowest score.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.score(text.as_py()) for text in texts], pa.float64())

    return score(text)
