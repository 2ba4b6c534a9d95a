"""Text quality by nearest-neighbour voting in a latent semantic space.

Labelled texts become short vectors by a truncated singular value
decomposition.  The vectors are few enough to broadcast, so each document is
compared with every one of them, in blocks, and its nearest neighbours vote
with their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.llm.samples import TEXTS_AT_ONCE, hashed_ngrams, labelled_features, unit_rows
from shelfwise.llm.text import BYTE_CODES, RollingHash, TextBlock, append_columns, text_blocks, word_spans

PER_LABEL = 1500
SHAPES = 1024
LATENT = 48
NEIGHBOURS = 15

SHAPE_OF_BYTE = np.array(
    [
        ord("a") if chr(c).islower() or c > 127 else ord("A") if chr(c).isupper() else ord("0") if chr(c).isdigit() else c
        for c in range(256)
    ],
    np.uint32,
)


def repetition(block: TextBlock) -> np.ndarray:
    """For runs of 1, 2 and 4 words, the share that repeats an earlier run of the same text."""
    roll = RollingHash()
    starts, ends, first = word_spans(block)
    words = roll.prefixes(roll.slices(roll.prefixes(BYTE_CODES[block.data]), starts, ends))
    text = np.repeat(np.arange(len(block)), np.diff(first))
    shares = np.zeros((len(block), 3), np.float32)
    for column, width in enumerate((1, 2, 4)):
        runs = roll.windows(words, width)
        inside = text[: len(runs)] == text[width - 1 :]
        owner, runs = text[: len(runs)][inside], runs[inside]
        order = np.lexsort((runs, owner))
        again = (runs[order][1:] == runs[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        repeats = np.bincount(owner[order][1:][again], minlength=len(block))
        shares[:, column] = repeats / np.maximum(1, np.bincount(owner, minlength=len(block)))
    return shares


def writing_style(block: TextBlock) -> np.ndarray:
    """Hashed n-grams of character shapes (case, digits, punctuation as itself), and repetition."""
    shapes = hashed_ngrams(SHAPE_OF_BYTE[block.data], block, (1, 2, 3), SHAPES)
    return np.hstack([shapes, repetition(block)])


@dataclass
class QualityModel:
    """Latent vectors of labelled texts; ``axes`` maps a style vector, less ``centre``, into their space."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    good: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> QualityModel:
        centre = x.mean(0)
        spread, directions = np.linalg.eigh((x - centre).T @ (x - centre))
        axes = directions[:, np.argsort(spread)[::-1][:LATENT]]
        return cls(centre, axes, unit_rows((x - centre) @ axes), labels.astype(np.float32))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Share of good labels among the nearest neighbours, weighted by their similarity."""
        near = unit_rows((x - self.centre) @ self.axes) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        who = np.argpartition(near, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(near, who, 1), 1e-6) ** 4
        return np.clip((weight * self.good[who]).sum(1) / weight.sum(1), 0, 1)


def learn_quality(labelled: DataFrame, label_col: str = "quality", text_col: str = "text") -> QualityModel | None:
    """Fit on at most ``2 * PER_LABEL`` texts of each label, 0 or 1; None if there are none."""
    x, labels = labelled_features(labelled, label_col, PER_LABEL, writing_style, text_col)
    return QualityModel.fit(np.array(x), np.array(labels)) if labels else None


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: the higher, the likelier is label 1.

    Only the whole text counts.  Null and wordless texts score 0; without a
    model every other text scores 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        for (texts,) in rows:
            scores: list[float] = []
            for block in text_blocks(texts, most=TEXTS_AT_ONCE):
                found = np.ones(len(block)) if shared.value is None else shared.value.score(writing_style(block))
                worded = np.diff(word_spans(block)[2]) > 0
                scores += np.where(worded, found, 0.0).tolist()
            yield [pa.array(scores, pa.float64())]

    return append_columns(docs, text_col, score, T.StructType([T.StructField("score", T.DoubleType())]))
