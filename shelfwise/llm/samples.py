"""Bounded training samples of labelled texts, with their features computed where the texts are."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import TextBlock, text_blocks

STEPS = 1_000_000
TEXTS_AT_ONCE = 256


def labelled_features(
    docs: DataFrame,
    label_col: str,
    per_label: int,
    features: Callable[[TextBlock], Iterable[np.ndarray]],
    text_col: str = "text",
    kind: str = "<f4",
) -> tuple[list[np.ndarray], list]:
    """Feature vectors, of element type ``kind``, and labels of about ``per_label`` rows of each label.

    There are never more than twice ``per_label`` rows for each label overall.

    Rows are picked by a hash of their text and label count, so the same table
    gives the same sample.  Null labels and null texts are left out.
    """
    known = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = [tuple(r) for r in known.groupBy(label_col).count().collect()]
    if not counts:
        return [], []
    dial = F.pmod(F.xxhash64(text_col, F.lit(1)), F.lit(STEPS))
    picked = F.lit(False)
    for label, n in counts:
        picked |= (F.col(label_col) == F.lit(label)) & (dial < min(STEPS, STEPS * per_label // n + 1))
    chosen = known.where(picked).select(F.col(label_col).alias("label"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lo = 0
            for block in text_blocks(batch.column(1), most=TEXTS_AT_ONCE):
                rows = [r.tobytes() for r in features(block)]
                labels = batch.column(0).slice(lo, len(block))
                yield pa.RecordBatch.from_arrays([labels, pa.array(rows, pa.binary())], names=["label", "x"])
                lo += len(block)

    schema = f"label {chosen.schema['label'].dataType.simpleString()}, x binary"
    rows = chosen.mapInArrow(measure, schema).limit(2 * per_label * len(counts)).collect()
    rows = sorted((r["x"], r["label"]) for r in rows)
    return [np.frombuffer(x, kind) for x, _ in rows], [label for _, label in rows]


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay."""
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return (x / np.where(length > 0, length, 1)).astype(np.float32)


def hashed_ngrams(codes: np.ndarray, block: TextBlock, widths: tuple[int, ...], size: int) -> np.ndarray:
    """Square roots of each text's n-gram counts over byte ``codes``, hashed to ``size`` columns; rows have length one."""
    counts = np.zeros(len(block) * size, np.int64)
    text = np.repeat(np.arange(len(block), dtype=np.int64) * size, np.diff(block.offsets))
    for width in widths:
        n = len(codes) - width + 1
        if n > 0:
            gram = np.full(n, width, np.uint32)
            for i in range(width):
                gram = (gram ^ codes[i : n + i]) * np.uint32(0x01000193)
            gram ^= gram >> np.uint32(15)
            inside = text[:n] == text[width - 1 :]
            at = text[:n] + (gram % np.uint32(size))
            counts += np.bincount(at[inside], minlength=len(counts))
    return unit_rows(np.sqrt(counts.reshape(len(block), size)))
