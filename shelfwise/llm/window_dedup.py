"""Removal of word windows that occur earlier in the corpus.

A count-min sketch, counted per partition and merged, marks every window that
may be repeated; an exact pass then groups only the marked windows.  The
sketch never underestimates, so no repeated window is lost, and what it marks
needlessly the exact pass clears.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.text import BYTE_CODES, RollingHash, TextBlock, append_columns, mix, text_blocks, word_spans

SKETCH_BITS = 27
SKETCH_ROWS = 2
STRIPES = 64
NO_DOCUMENT = -(2**63)


class Windows:
    """All windows of ``width`` words in a block of texts: their text, start word, hash, and a marker gram inside each.

    The marker of a window is its rightmost smallest gram of half the width.
    Equal windows have equal markers at equal places, so a marker occurs at
    least as often as its window, and there are far fewer markers.
    """

    def __init__(self, block: TextBlock, width: int, roll: RollingHash) -> None:
        self.starts, self.ends, self.first = word_spans(block)
        words = roll.slices(roll.prefixes(BYTE_CODES[block.data]), self.starts, self.ends)
        sequence = roll.prefixes(words)
        hashes = roll.windows(sequence, width)
        text = np.repeat(np.arange(len(block)), np.diff(self.first))[: len(hashes)]
        self.at = np.flatnonzero(np.arange(len(hashes)) + width <= self.first[text + 1])
        self.text, self.hash = text[self.at], hashes[self.at]
        self.start = self.at - self.first[self.text]
        half = max(1, width // 2)
        grams = roll.windows(sequence, half)
        best, where = grams[: len(hashes)].copy(), np.arange(len(hashes))
        for shift in range(1, width - half + 1):
            later = grams[shift : shift + len(hashes)]
            smaller = later <= best
            best[smaller] = later[smaller]
            where[smaller] = np.flatnonzero(smaller) + shift
        self.marker, self.marker_at = best[self.at], where[self.at]


def _cells(markers: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(markers + np.uint64(row + 1)) >> np.uint64(64 - bits)).astype(np.int64)


def repeated_cells(docs: DataFrame, text_col: str, width: int, bits: int) -> np.ndarray:
    """The merged sketch: for each sketch row, a bitmap of the cells counted at least twice.

    Counts stop at two, as only "repeated or not" matters.  Partitions send
    their counted cells, so what moves grows with the texts; the merged
    bitmaps have a fixed size of ``SKETCH_ROWS * 2**bits / 8`` bytes.
    """
    stripe_cells = 2**bits // STRIPES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = RollingHash()
        for batch in batches:
            found: list[np.ndarray] = []
            for block in text_blocks(batch.column(0)):
                w = Windows(block, width, roll)
                new = np.concatenate([[True], w.marker_at[1:] != w.marker_at[:-1]])[: len(w.marker)]
                found.append(w.marker[new])
            markers = np.concatenate(found) if found else np.zeros(0, np.uint64)
            for row in range(SKETCH_ROWS):
                cells = np.sort(_cells(markers, row, bits))
                edges = np.searchsorted(cells, np.arange(STRIPES + 1) * stripe_cells)
                parts = [(cells[a:b] - s * stripe_cells).astype("<u4").tobytes() for s, (a, b) in enumerate(zip(edges, edges[1:]))]
                yield pa.RecordBatch.from_pydict(
                    {"stripe": pa.array(range(row * STRIPES, (row + 1) * STRIPES), pa.int32()), "cells": parts}
                )

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, packed in zip(batch["stripe"], batch["cells"], strict=True):
                total = counts.setdefault(stripe, np.zeros(stripe_cells, np.uint8))
                cells = np.frombuffer(packed, "<u4")
                twice = cells[1:][cells[1:] == cells[:-1]]
                total[cells] = np.minimum(total[cells] + 1, 2)
                total[twice] = 2
        for stripe, total in counts.items():
            yield pd.DataFrame({"stripe": [stripe], "bitmap": [np.packbits(total == 2).tobytes()]})

    counted = docs.select(text_col).mapInArrow(count, "stripe int, cells binary")
    merged = counted.repartition(STRIPES, "stripe").mapInPandas(merge, "stripe int, bitmap binary")
    bitmaps = np.zeros((SKETCH_ROWS * STRIPES, stripe_cells // 8), np.uint8)
    for stripe, bitmap in merged.toLocalIterator():
        bitmaps[stripe] = np.frombuffer(bitmap, np.uint8)
    return bitmaps.reshape(SKETCH_ROWS, -1)


def _marked(w: Windows, sketch: np.ndarray, bits: int) -> np.ndarray:
    """Whether the sketch counts each window at least twice."""
    marked = np.ones(len(w.marker), bool)
    for row in range(SKETCH_ROWS):
        cells = _cells(w.marker, row, bits)
        marked &= (sketch[row][cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
    return marked


def remove_repeated_windows(
    docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text", sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: its words without those in earlier-seen windows.

    A word goes when a window of ``width`` consecutive words covers it whose
    word sequence also starts earlier: in a text of smaller id, or earlier in
    the same text.  Windows are judged on the input.  Words are runs without
    white space; kept ones are joined by one space.  Null and short texts have
    no window.  Rows of one id count as one document: exact repeats all keep
    what the document keeps.  Null ids come first, as one document.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, text_col, width, sketch_bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = RollingHash()
        for batch in batches:
            ids, lo = np.asarray(batch.column(0)), 0
            for block in text_blocks(batch.column(1)):
                w = Windows(block, width, roll)
                m = _marked(w, sketch.value, sketch_bits)
                columns = [w.hash[m].view(np.int64), ids[lo + w.text[m]], w.start[m].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["hash", "doc", "start"])
                lo += len(block)

    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_DOCUMENT)).alias("doc")
    marked = docs.select(doc, text_col).mapInArrow(candidates, "hash long, doc long, start int")
    first = marked.groupBy("hash").agg(F.min(F.struct("doc", "start")).alias("first")).select("first.*")
    firsts = first.groupBy("doc").agg(F.collect_list("start").alias("starts"))

    def remove(rows: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        roll = RollingHash()
        for texts, starts in rows:
            lo = 0
            n_words, n_removed, kept = [], [], []
            for block in text_blocks(texts):
                w = Windows(block, width, roll)
                own = starts.slice(lo, len(block))
                keep_at = own.flatten().to_numpy() + np.repeat(w.first[:-1], own.value_lengths().fill_null(0))
                gone = _marked(w, sketch.value, sketch_bits)
                gone &= ~np.isin(w.at, keep_at)
                cover = np.zeros(len(w.starts) + 1, np.int32)
                np.add.at(cover, w.at[gone], 1)
                np.add.at(cover, w.at[gone] + width, -1)
                removed = np.cumsum(cover[:-1]) > 0
                before = np.concatenate([[0], np.cumsum(removed)])
                n_words += np.diff(w.first).tolist()
                n_removed += np.diff(before[w.first]).tolist()
                kept += _join_words(block, w, ~removed)
                lo += len(block)
            yield [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]

    schema = T.StructType(
        [
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept_text", T.StringType()),
        ]
    )
    return append_columns(docs, text_col, remove, schema, firsts, {"doc": doc})


def _join_words(block: TextBlock, w: Windows, keep: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by one space."""
    word_text = np.repeat(np.arange(len(block)), np.diff(w.first))[keep]
    starts, ends = w.starts[keep], w.ends[keep]
    more = np.concatenate([word_text[1:] == word_text[:-1], [False]])[: len(starts)]
    data = np.concatenate([block.data, [0x20]]).astype(np.uint8)
    data[ends[more]] = 0x20
    edge = np.zeros(len(data) + 1, np.int8)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends + more, -1)
    mask = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    sizes = np.concatenate([[0], np.cumsum(mask)])
    flat, cuts = data[mask].tobytes(), sizes[block.offsets].copy()
    return [flat[a:b] for a, b in zip(cuts, cuts[1:])]
