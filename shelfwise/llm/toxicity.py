"""Toxicity grades by cumulative-link ordinal regression on sparse word features.

One weight vector serves all ordered thresholds: the chance that a text's grade
exceeds ``k`` is ``sigmoid(weights . features - threshold[k])``.  The expected
severity is the sum of these chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.llm.language import LOWER
from shelfwise.llm.samples import labelled_features
from shelfwise.llm.text import BYTE_CODES, RollingHash, TextBlock, append_columns, text_blocks

PER_GRADE = 2500
PREFIXES = (4, 5, 6, 64)
LEAST_SHARE = 0.02
LIFT = 10
LETTER = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])


def word_features(block: TextBlock, roll: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """Text and hashed feature of every word's beginnings of 4, 5 and 6 bytes and of the word itself, in lower case."""
    inside = np.concatenate([[False], LETTER[block.data], [False]])
    inside_next = inside[1:].copy()
    cut = block.offsets[1:-1]
    starts = inside_next[:-1] & ~inside[:-2]
    starts[cut[cut < len(starts)]] |= inside_next[:-1][cut[cut < len(starts)]]
    starts = np.flatnonzero(starts)
    breaks = np.union1d(np.flatnonzero(~inside_next), block.offsets)
    ends = breaks[np.searchsorted(breaks, starts, "right")]
    text = np.searchsorted(block.offsets, starts, "right") - 1
    prefixes = roll.prefixes(BYTE_CODES[LOWER[block.data]])
    found = []
    for k, length in enumerate(PREFIXES):
        stop = np.minimum(starts + length, ends)
        found.append((roll.slices(prefixes, starts, stop) + np.uint64(k)) >> np.uint64(32))
    return np.tile(text, len(PREFIXES)), np.concatenate(found).astype(np.int64)


def _feature_rows(block: TextBlock) -> list[np.ndarray]:
    """Each text's distinct features."""
    text, feature = word_features(block, RollingHash())
    return [np.unique(feature[text == i]).astype("<u4") for i in range(len(block))]


@dataclass
class SeverityModel:
    """The telling features, in order, with their weights, and one threshold below each grade."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, rows: list[np.ndarray], grades: np.ndarray, steps: int = 1000, sparsity: float = 1e-4) -> SeverityModel:
        """Accelerated proximal gradient descent over the features that graded texts hold far oftener than others."""
        text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        names, feature = np.unique(np.concatenate(rows), return_inverse=True)
        marked = grades > 0
        above = np.bincount(feature, marked[text], len(names)) / max(1, marked.sum())
        below = np.bincount(feature, ~marked[text], len(names)) / max(1, (~marked).sum())
        telling = (above >= LEAST_SHARE) & (above >= LIFT * below)
        text, feature = text[telling[feature]], feature[telling[feature]]
        levels = int(grades.max())
        over = grades[:, None] > np.arange(levels)
        balance = 1 / np.bincount(grades, minlength=levels + 1)[grades] / (levels + 1)
        weights, ahead = np.zeros(len(names)), np.zeros(len(names))
        thresholds = np.linspace(0, 1, levels)
        rate = 4 / (levels * max(1, np.bincount(text).max(initial=0)))
        for step in range(steps):
            margin = np.bincount(text, ahead[feature], len(rows))
            chance = 1 / (1 + np.exp(np.clip(thresholds - margin[:, None], -30, 30)))
            error = balance[:, None] * (over - chance)
            slope = np.bincount(feature, error.sum(1)[text], len(names))
            moved = ahead + rate * slope
            new = np.sign(moved) * np.maximum(0, np.abs(moved) - rate * sparsity)
            ahead = new + step / (step + 3) * (new - weights)
            weights = new
            thresholds = np.maximum.accumulate(thresholds - 2 * error.sum(0))
        telling = weights != 0
        return cls(names[telling].astype(np.int64), weights[telling], thresholds)

    def margin(self, text: np.ndarray, feature: np.ndarray, texts: int) -> np.ndarray:
        """Summed weights of each text's distinct telling features."""
        if not len(self.features):
            return np.zeros(texts)
        at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
        told = self.features[at] == feature
        pair = np.unique(text[told] * len(self.features) + at[told])
        return np.bincount(pair // len(self.features), self.weights[pair % len(self.features)], texts)

    def severity(self, block: TextBlock, roll: RollingHash) -> np.ndarray:
        text, feature = word_features(block, roll)
        margin = self.margin(text, feature, len(block))
        return (1 / (1 + np.exp(np.clip(self.thresholds - margin[:, None], -30, 30)))).sum(1)


def learn_severity(
    labelled: DataFrame, grade_col: str, text_col: str = "text", levels: int = 1
) -> SeverityModel | None:
    """Fit on at most ``2 * PER_GRADE`` texts of each grade 0, 1, 2, ...; None unless a grade above 0 occurs.

    Where texts are only marked 0 or 1, ``levels`` above 1 splits those marked
    1 into so many grades of equal size: by how many telling words a first fit
    finds in them.
    """
    rows, grades = labelled_features(labelled, grade_col, PER_GRADE, _feature_rows, text_col, "<u4")
    if not grades or max(grades) < 1:
        return None
    grade = np.array(grades)
    model = SeverityModel.fit(rows, grade)
    if levels > 1 and grade.max() == 1:
        marked = np.flatnonzero(grade)
        telling = np.array([model.margin(np.zeros(len(rows[i]), int), rows[i].astype(int), 1)[0] for i in marked])
        grade[marked] += np.searchsorted(np.quantile(telling, np.arange(1, levels) / levels), telling)
        if len(np.unique(grade)) == levels + 1:
            model = SeverityModel.fit(rows, grade)
    return model


def grade_toxicity(docs: DataFrame, model: SeverityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``severity``, the expected grade, and ``grade``, the nearest whole one, from the whole text.

    Null and wordless texts, and all texts without a model, have severity 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(rows: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        roll = RollingHash()
        for (texts,) in rows:
            found = [np.zeros(0)]
            for block in text_blocks(texts):
                severity = np.zeros(len(block)) if shared.value is None else shared.value.severity(block, roll)
                blank = np.diff(np.concatenate([[0], np.cumsum(LETTER[block.data])])[block.offsets]) == 0
                found.append(np.where(blank, 0.0, severity))
            severity = np.concatenate(found)
            yield [pa.array(severity), pa.array(np.rint(severity).astype(np.int32))]

    schema = T.StructType([T.StructField("severity", T.DoubleType()), T.StructField("grade", T.IntegerType())])
    return append_columns(docs, text_col, grade, schema)
