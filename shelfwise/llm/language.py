"""Language identification: first the language family, then the language among its closest relatives.

Families are groups of languages whose byte n-gram profiles are alike.  At both
levels, linear support vector machines compare the classes two by two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.llm.samples import TEXTS_AT_ONCE, hashed_ngrams, labelled_features
from shelfwise.llm.text import TextBlock, append_columns, text_blocks

UNDETERMINED = "und"
PROFILE = 4096
PER_LANGUAGE = 600
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint32)
ASCII_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])


def profile(block: TextBlock) -> np.ndarray:
    return hashed_ngrams(LOWER[block.data], block, (1, 2, 3), PROFILE)


def linear_svm(x: np.ndarray, side: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights, the last one for a constant, that separate ``side`` +1 from -1 with squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype(np.float32)
    w, ahead, rate = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), 0.25
    for step in range(steps):
        slack = np.maximum(0, 1 - side * (x @ ahead))
        new = ahead + rate * (2 * (weight * slack * side) @ x - penalty * ahead)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass
class PairwiseClassifier:
    """One linear machine for each two classes; the class that wins most comparisons is predicted."""

    classes: list
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray, classes: list) -> PairwiseClassifier:
        weights = [np.zeros((0, x.shape[1] + 1), np.float32)]
        for a, b in combinations(classes, 2):
            both = (labels == a) | (labels == b)
            weights.append(linear_svm(x[both], np.where(labels[both] == a, 1, -1).astype(np.float32))[None])
        return cls(classes, np.concatenate(weights))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each row's class, and its mean certainty over the comparisons it took part in."""
        won = np.zeros((len(x), len(self.classes)))
        sure = np.zeros_like(won)
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            chance = 1 / (1 + np.exp(-4 * np.clip(margins[:, k], -20, 20)))
            won[:, a] += margins[:, k] >= 0
            won[:, b] += margins[:, k] < 0
            sure[:, a] += chance
            sure[:, b] += 1 - chance
        rounds = max(1, len(self.classes) - 1)
        best = np.argmax(won + sure / (rounds + 1), axis=1)
        return best, sure[np.arange(len(x)), best] / rounds if len(self.classes) > 1 else np.ones(len(x))


def language_families(x: np.ndarray, labels: np.ndarray) -> list[list[str]]:
    """Group the languages whose mean profiles are more alike than the average pair."""
    names = sorted(set(labels.tolist()))
    means = np.array([x[labels == n].mean(0) for n in names])
    means -= means.mean(0)
    means /= np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
    alike = means @ means.T
    family = list(range(len(names)))
    middle = np.mean([alike[a, b] for a, b in combinations(range(len(names)), 2)] or [0])
    for a, b in combinations(range(len(names)), 2):
        if alike[a, b] > middle and np.argmax(alike[a] - 2 * np.eye(len(names))[a]) == b:
            family = [family[a] if f == family[b] else f for f in family]
    return [[n for n, f in zip(names, family) if f == k] for k in sorted(set(family))]


@dataclass
class LanguageModel:
    families: PairwiseClassifier
    members: list[PairwiseClassifier]

    @classmethod
    def fit(cls, x: np.ndarray, languages: list[str]) -> LanguageModel:
        labels = np.array(languages)
        groups = language_families(x, labels)
        family = np.array([next(i for i, g in enumerate(groups) if n in g) for n in languages])
        return cls(
            PairwiseClassifier.fit(x, family, list(range(len(groups)))),
            [PairwiseClassifier.fit(x, labels, g) for g in groups],
        )

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(x)
        language = np.full(len(x), UNDETERMINED, object)
        for i, member in enumerate(self.members):
            rows = np.flatnonzero(family == i)
            if len(rows):
                best, sure = member.predict(x[rows])
                language[rows] = np.array(member.classes, object)[best]
                score[rows] *= sure
        return language, score


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel | None:
    """Fit on at most ``2 * PER_LANGUAGE`` rows of each language; None if no row has a language and a text."""
    x, languages = labelled_features(docs, lang_col, PER_LANGUAGE, profile, text_col)
    return LanguageModel.fit(np.array(x), languages) if languages else None


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode()))


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the certainty from 0 to 1, judged by the whole text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model is None.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(rows: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        for (texts,) in rows:
            languages: list[str] = []
            scores: list[float] = []
            for block in text_blocks(texts, most=TEXTS_AT_ONCE):
                seen = np.concatenate([[0], np.cumsum(ASCII_LETTER[block.data])])[block.offsets]
                letters = np.diff(seen) > 0
                letters |= [not ok and _has_letter(block.text(i)) for i, ok in enumerate(letters)]
                if shared.value is None:
                    letters[:] = False
                    language, score = np.full(len(block), UNDETERMINED, object), np.zeros(len(block))
                else:
                    language, score = shared.value.predict(profile(block))
                languages += np.where(letters, language, UNDETERMINED).tolist()
                scores += np.where(letters, score, 0.0).tolist()
            yield [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]

    schema = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return append_columns(docs, text_col, identify, schema)
