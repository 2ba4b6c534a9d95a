"""Removal of long byte strings that occur more than once, by a distributed, hash-compared suffix sort.

Each window of ``width`` bytes has an anchor: the smallest gram of bytes in it.
Equal windows have equal anchors at equal places, so only windows with equal
anchors need comparing, and neighbouring windows that share an anchor travel as
one segment.  A segment whose anchor occurs once is unique; if all segments of
an anchor are equal, all are repeated.  For the rest, the texts on both sides
of the anchors are suffix-sorted.  Two suffixes are compared by their longest
common extension: a binary search over prefix polynomial hashes, confirmed on
the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.components import stored
from shelfwise.llm.text import BYTE_CODES, RollingHash, TextBlock, append_columns, mix, text_blocks

GRAM = 64
FILTER_BITS = 27
LARGE_ANCHOR = 500
SORT_BYTES = 1 << 19
PLACE = np.uint64(2**30 - 1)
ALL_BITS = 2**64 - 1


class Segments:
    """Runs of windows that share an anchor: ``count`` windows from byte ``start`` on, all holding the gram at ``anchor``."""

    def __init__(self, block: TextBlock, width: int, roll: RollingHash) -> None:
        self.prefixes, span = roll.prefixes(BYTE_CODES[block.data]), width - GRAM + 1
        grams, n = roll.windows(self.prefixes, GRAM), len(block.data) - width + 1
        self.text = self.start = self.anchor = self.count = np.zeros(0, np.int64)
        if n > 0:
            ranked = np.full(-(-len(grams) // span) * span, ALL_BITS, np.uint64)
            ranked[: len(grams)] = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
            ranked = ranked.reshape(-1, span)
            ahead = np.minimum.accumulate(ranked, 1).ravel()
            behind = np.minimum.accumulate(ranked[:, ::-1], 1)[:, ::-1].ravel()
            anchor = (np.minimum(behind[:n], ahead[span - 1 : span - 1 + n]) & PLACE).astype(np.int64)
            new = np.concatenate([[True], anchor[1:] != anchor[:-1], [True]])
            new[block.offsets[(block.offsets < n)]] = True
            last = np.clip(block.offsets[1:] - width + 1, 0, n)
            new[last[last < n]] = True
            start = np.flatnonzero(new[:-1])
            end = np.flatnonzero(new[1:]) + 1
            text = np.searchsorted(block.offsets, start, "right") - 1
            whole = end + width - 1 <= block.offsets[text + 1]
            self.text, self.start, self.count = text[whole], start[whole], (end - start)[whole]
            self.anchor = anchor[self.start]
        self.gram = grams[self.anchor] if n > 0 else np.zeros(0, np.uint64)
        self.body = roll.slices(self.prefixes, self.start, self.start + self.count + width - 1)
        self.place = self.start - block.offsets[self.text]


def _batches(batch: pa.RecordBatch) -> Iterator[tuple[TextBlock, np.ndarray]]:
    ids, lo = np.asarray(batch.column(0)), 0
    for block in text_blocks(batch.column(1)):
        yield block, ids[lo : lo + len(block)]
        lo += len(block)


def _in_filter(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    cells = keys >> np.uint64(64 - FILTER_BITS)
    return (bitmap[(cells >> np.uint64(3)).astype(np.int64)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def repeated_anchor_filters(anchors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Filters of the anchors that have different segments, and of those among them with very many."""
    cell = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    cells = anchors.where("least <> most").groupBy(cell.alias("cell")).agg(F.max(F.col("segments") > LARGE_ANCHOR).alias("large"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((2, 2**FILTER_BITS // 8), np.uint8)
        for batch in batches:
            at = np.asarray(batch.column(0)).astype(np.int64)
            large = batch.column(1).to_numpy(zero_copy_only=False)
            for row, some in ((0, at), (1, at[large])):
                np.bitwise_or.at(both[row], some >> 3, np.uint8(1) << (some & 7).astype(np.uint8))
        used = np.flatnonzero(both[0].reshape(-1, 4096).any(1))
        for page in used:
            held = both[:, page * 4096 : (page + 1) * 4096]
            yield pa.RecordBatch.from_pydict(
                {"page": [int(page)], "some": [held[0].tobytes()], "large": [held[1].tobytes()]}
            )

    filters = np.zeros((2, 2**FILTER_BITS // 8), np.uint8)
    pages = cells.mapInArrow(pack, "page long, some binary, large binary")
    for page, some, large in pages.toLocalIterator():
        at = slice(page * 4096, (page + 1) * 4096)
        filters[0, at] |= np.frombuffer(some, np.uint8)
        filters[1, at] |= np.frombuffer(large, np.uint8)
    return filters[0], filters[1]


class Extensions:
    """Longest common extensions of the suffixes of one byte string, found by hash and confirmed on the bytes."""

    def __init__(self, data: bytes) -> None:
        roll = RollingHash()
        self.data = data
        self.prefix = roll.prefixes(BYTE_CODES[np.frombuffer(data, np.uint8)]).tolist()
        self.power = roll.up[: len(data) + 1].tolist()

    def common(self, a: int, b: int, most: int) -> int:
        """How many bytes, up to ``most``, are the same from ``a`` and from ``b`` on."""
        if a > b:
            a, b = b, a
        prefix, shift = self.prefix, self.power[b - a]
        base = prefix[a] * shift - prefix[b]
        lo, hi = 0, most
        while lo < hi:
            middle = (lo + hi + 1) >> 1
            if (prefix[a + middle] * shift - prefix[b + middle] - base) & ALL_BITS:
                hi = middle - 1
            else:
                lo = middle
        while self.data[a : a + lo] != self.data[b : b + lo]:
            lo -= 1
        return lo


def suffix_order(data: bytes, starts: list[int], ends: list[int], group: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the strings ``data[start:end]`` by group and bytes, and each one's extension with the one before.

    Python's sort is a merge sort; every comparison takes logarithmic time in
    the strings' length.
    """
    find = Extensions(data)

    def compare(i: int, j: int) -> int:
        if group[i] != group[j]:
            return -1 if group[i] < group[j] else 1
        a, b = starts[i], starts[j]
        most = min(ends[i] - a, ends[j] - b)
        same = find.common(a, b, most)
        if same < most:
            return data[a + same] - data[b + same]
        return (ends[i] - a) - (ends[j] - b)

    order = sorted(range(len(starts)), key=cmp_to_key(compare))
    shared = [0] * len(order)
    for k in range(1, len(order)):
        i, j = order[k - 1], order[k]
        if group[i] == group[j]:
            shared[k] = find.common(starts[i], starts[j], min(ends[i] - starts[i], ends[j] - starts[j]))
    return np.array(order, np.int64), np.array(shared, np.int64)


def unique_windows(texts: list[bytes], left: np.ndarray, group: list[int], copies: np.ndarray, width: int) -> np.ndarray:
    """Which windows of each segment occur nowhere else, as a matrix by segment and by bytes before the anchor.

    ``left`` has the bytes before each segment's anchor.  Windows that start
    ``o`` bytes before the anchor are equal if the texts agree on ``o`` bytes
    before it and ``width - o`` bytes after it.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    data = b"".join(texts)
    anchors = offsets + left
    after, after_shared = suffix_order(data, anchors.tolist(), (offsets + sizes).tolist(), group)
    back = b"".join(t[::-1] for t in texts)
    before, before_shared = suffix_order(back, (offsets + sizes - left).tolist(), (offsets + sizes).tolist(), group)
    unique = np.zeros((len(texts), width - GRAM + 1), bool)
    side = np.zeros((2, len(texts)), np.int64)
    for o in range(width - GRAM + 1):
        here = np.flatnonzero((left >= o) & (sizes - left >= width - o))
        if len(here):
            side[0, after] = np.cumsum(after_shared < width - o)
            side[1, before] = np.cumsum((before_shared < o) | (before_shared == 0) & (o > 0))
            if o == 0:
                side[1] = 0
            _, kind = np.unique(side[0, here] * (len(texts) + 1) + side[1, here], return_inverse=True)
            unique[here, o] = np.bincount(kind, copies[here])[kind] == 1
    return unique


def remove_repeated_strings(
    docs: DataFrame, width: int = 200, text_col: str = "text", whole_characters: bool = False
) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``: its UTF-8 bytes without repeated strings.

    A byte goes when a string of ``width`` bytes covers it that also starts
    anywhere else, in the same text (overlaps count) or another row's.  All
    occurrences go, judged on the input; matches never cross texts.
    ``n_spans`` counts the maximal removed runs.  Null counts as empty, and
    texts shorter than ``width`` keep everything.  Rows with equal texts repeat
    each other, whatever their ids.  With ``whole_characters``, a character
    that loses one byte goes entirely, so that ``kept`` stays readable text.
    """
    context = docs.sparkSession.sparkContext
    document = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(document.alias("doc"), F.col(text_col).alias("text"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = RollingHash()
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(5)]
            for block, ids in _batches(batch):
                s = Segments(block, width, roll)
                for column, part in zip(columns, (s.gram, s.body, ids[s.text], s.place, s.count)):
                    column.append(part)
            if columns[0]:
                gram, body, doc, place, count = map(np.concatenate, columns)
                _, at, copies = np.unique(body, return_index=True, return_counts=True)
                made = (gram[at].view(np.int64), body[at].view(np.int64), copies, doc[at], place[at] << 16 | count[at])
                yield pa.RecordBatch.from_arrays(list(map(pa.array, made)), names=["gram", "body", "copies", "doc", "windows"])

    found = texts.mapInArrow(segments, "gram long, body long, copies long, doc long, windows long")
    anchors = found.groupBy("gram").agg(
        F.min("body").alias("least"),
        F.max("body").alias("most"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("segments"),
        F.min("doc").alias("doc"),
        F.min("windows").alias("windows"),
    )
    anchors = stored(anchors.where("copies = 1 or least <> most"), "anchors")
    some, large = map(context.broadcast, repeated_anchor_filters(anchors))

    def contested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments of anchors with different segments, with their text; those of very frequent anchors window by window."""
        roll = RollingHash()
        names = ["key", "copies", "doc", "windows", "before", "text"]
        for batch in batches:
            distinct: dict[int, list] = {}
            for block, ids in _batches(batch):
                s = Segments(block, width, roll)
                picked = np.flatnonzero(_in_filter(s.gram, some.value))
                often = _in_filter(s.gram[picked], large.value)
                k = picked[~often]
                made = (s.gram[k].view(np.int64), ids[s.text[k]], s.place[k] << 16 | s.count[k], s.anchor[k] - s.start[k])
                spans = zip(s.start[k].tolist(), (s.start[k] + s.count[k] + width - 1).tolist())
                for body, (lo, hi), *row in zip(s.body[k].tolist(), spans, *(c.tolist() for c in made)):
                    if body in distinct:
                        distinct[body][1] += 1
                    else:
                        distinct[body] = [row[0], 1, *row[1:], block.data[lo:hi].tobytes()]
                k = picked[often]
                if len(k):
                    own = np.repeat(k, s.count[k])
                    step = np.arange(len(own)) - np.repeat(np.cumsum(s.count[k]) - s.count[k], s.count[k])
                    start = s.start[own] + step
                    hashes = mix(roll.slices(s.prefixes, start, start + width))
                    _, at, copies = np.unique(hashes, return_index=True, return_counts=True)
                    place = (s.place[own] + step)[at] << 16 | 1
                    made = (hashes[at].view(np.int64), copies, ids[s.text[own[at]]], place, np.zeros(len(at), np.int64))
                    yield pa.RecordBatch.from_arrays([*map(pa.array, made), pa.nulls(len(at), pa.binary())], names=names)
            if distinct:
                kinds = [pa.int64()] * 5 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*distinct.values()), kinds)], names=names)

    rows = stored(
        texts.mapInArrow(contested, "key long, copies long, doc long, windows long, before long, text binary"), "segments"
    )
    single = rows.where("text is null").groupBy("key").agg(
        F.sum("copies").alias("copies"), F.min("doc").alias("doc"), F.min("windows").alias("windows")
    )

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def unique_runs(part: list[np.ndarray]) -> pa.RecordBatch:
            kinds: dict[bytes, int] = {}
            kind = np.array([kinds.setdefault(t, len(kinds)) for t in part[5]])
            total = np.bincount(kind, part[1])
            first = np.zeros(len(kinds), np.int64)
            first[kind[::-1]] = np.arange(len(kind))[::-1]
            key, _, doc, windows, before, text = (c[first] for c in part)
            unique = unique_windows(text.tolist(), before, key.tolist(), total, width)
            edge = np.diff(np.pad(unique[:, ::-1].astype(np.int8), ((0, 0), (1, 1))))
            (row, first), (_, last) = np.nonzero(edge == 1), np.nonzero(edge == -1)
            start = (windows[row] >> 16) + before[row] - (width - GRAM) + first
            return pa.RecordBatch.from_pydict({"doc": doc[row], "windows": start << 16 | (last - first)})

        held: list[list[np.ndarray]] = []
        size = 0
        for batch in batches:
            columns = [np.asarray(c) for c in batch.columns[:5]] + [batch.column(5).to_numpy(zero_copy_only=False)]
            cut = np.flatnonzero(columns[0][1:] != columns[0][:-1]) + 1
            if held and len(columns[0]) and held[-1][0][-1] != columns[0][0]:
                cut = np.concatenate([[0], cut])
            lo = 0
            for hi in [*cut.tolist(), len(columns[0])]:
                if lo < hi:
                    held.append([c[lo:hi] for c in columns])
                    size += sum(map(len, held[-1][5]))
                if size > SORT_BYTES and hi < len(columns[0]):
                    yield unique_runs([np.concatenate(c) for c in zip(*held)])
                    held, size = [], 0
                lo = hi
        if held:
            yield unique_runs([np.concatenate(c) for c in zip(*held)])

    compared = rows.where("text is not null").select("key", "copies", "doc", "windows", "before", "text")
    sorted_windows = compared.repartition("key").sortWithinPartitions("key").mapInArrow(sort_suffixes, "doc long, windows long")
    unique = (
        anchors.where("copies = 1").select("doc", "windows")
        .union(single.where("copies = 1").select("doc", "windows"))
        .union(sorted_windows)
    )
    facts = unique.groupBy("doc").agg(F.collect_list("windows").alias("unique"))

    def remove(rows: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        for column, unique in rows:
            made: list[tuple[int, int, int, bytes]] = []
            for text, runs in zip(column.fill_null("").cast(pa.binary()), unique):
                data = np.frombuffer(text.as_py(), np.uint8)
                edge = np.zeros(max(0, len(data) - width + 1) + 1, np.int32)
                if runs.is_valid:
                    packed = runs.values.to_numpy()
                    np.add.at(edge, packed >> 16, 1)
                    np.add.at(edge, (packed >> 16) + (packed & 0xFFFF), -1)
                repeated = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
                cover = np.zeros(len(data) + 1, np.int32)
                cover[repeated] += 1
                cover[repeated + width] -= 1
                gone = np.cumsum(cover[:-1]) > 0
                if whole_characters and gone.any():
                    character = np.cumsum(data & 0xC0 != 0x80)
                    gone = np.isin(character, character[gone])
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                made.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            yield [pa.array(c, t) for c, t in zip(zip(*made), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]

    schema = T.StructType(
        [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept", T.BinaryType())]
    )
    return append_columns(docs, text_col, remove, schema, facts, {"doc": document})
