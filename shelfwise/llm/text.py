"""Shared text plumbing: running a function over whole texts in Arrow batches, rolling hashes and stable folds."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class TextBlock:
    """Consecutive texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES, most: int = 1 << 14) -> Iterator[TextBlock]:
    """Cut an Arrow string column into blocks of at most ``most`` whole texts, about ``limit`` bytes; null counts as empty."""
    if len(texts) == 0:
        return
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        hi = min(hi, lo + most)
        yield TextBlock(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


class RollingHash:
    """Prefix polynomial hashes modulo 2**64 of a sequence of codes; any slice's hash takes constant time."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.up) <= n:
            size = max(n + 1, 2 * len(self.up))
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def prefixes(self, codes: np.ndarray) -> np.ndarray:
        self._grow(len(codes))
        out = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.up[: len(codes)], out=out[1:])
        return out

    def slices(self, prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefixes[ends] - prefixes[starts]) * self.down[starts])

    def windows(self, prefixes: np.ndarray, width: int) -> np.ndarray:
        """Hashes of all slices of ``width`` codes, by start."""
        n = max(0, len(prefixes) - width)
        return mix((prefixes[width:] - prefixes[:n]) * self.down[:n])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash's entropy over all its bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_spans(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words ``[^\\x20\\x09-\\x0D]+``, and the offset of each text's first word."""
    inside = np.zeros(len(block.data) + 2, np.int8)
    inside[1:-1] = ~SPACE[block.data]
    inner = block.offsets[(block.offsets > 0) & (block.offsets < len(block.data))]
    change = np.diff(inside)
    starts, ends = change == 1, change == -1
    cut = inner[(inside[inner] == 1) & (inside[inner + 1] == 1)]
    starts[cut] = True
    ends[cut] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, block.offsets)


def append_columns(
    docs: DataFrame,
    text_col: str,
    function: Callable[[Iterator[list[pa.Array]]], Iterator[list[pa.Array]]],
    schema: T.StructType,
    facts: DataFrame | None = None,
    keys: dict[str, Column] | None = None,
    keep_text: bool = True,
    part_bytes: int | None = None,
) -> DataFrame:
    """``docs`` with the columns that ``function`` computes from each whole text.

    ``function`` gets an iterator of Arrow columns, the texts first, and yields
    the new columns for each.  ``facts`` holds at most one row of further
    columns per ``keys`` value; they follow the texts, null where there are
    none.  All columns of ``docs`` are kept; one that has a new column's name
    (in any case) is replaced.  Without ``keep_text``, the texts are left out of
    the result, which spares sending them back.
    """
    new = {f.name.lower() for f in schema}
    kept = [c for c in docs.columns if c.lower() not in new]
    carried = [text_col, *(c for c in kept if c != text_col)]
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carried)]).alias("row")
    packed = docs.select(row, *[c.alias(k) for k, c in (keys or {}).items()])
    extras = []
    if facts is not None:
        extras = [c for c in facts.columns if c not in keys]
        packed = packed.join(facts, list(keys), "left").select("row", *extras)

    def row_of(*columns: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(columns, names=[f"c{i}" for i in range(len(columns))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []

        def parts() -> Iterator[pa.RecordBatch]:
            for b in batches:
                step = max(1, len(b) * part_bytes // max(1, b.nbytes)) if part_bytes else max(1, len(b))
                yield from (b.slice(lo, step) for lo in range(0, len(b), step))

        def columns() -> Iterator[list[pa.Array]]:
            for b in parts():
                texts, *others = b.column(0).flatten()
                rows.append(b.column(0) if keep_text else row_of(pa.nulls(len(texts), texts.type), *others))
                yield [texts, *b.columns[1:]]

        for made in function(columns()):
            yield pa.RecordBatch.from_arrays([rows.pop(), *made], names=["row", *schema.names])

    out = packed.mapInArrow(run, T.StructType([packed.schema["row"], *schema.fields]))
    place = {c: i for i, c in enumerate(carried)}
    kept = [c for c in kept if keep_text or c != text_col]
    return out.select(*[F.col("row").getField(f"c{place[c]}").alias(c) for c in kept], *schema.names)


def fold(key: Column, folds: int) -> Column:
    """A row's fold: CRC-32 of the key as text, modulo ``folds``; null for a null key."""
    return F.crc32(key.cast("string")) % folds
