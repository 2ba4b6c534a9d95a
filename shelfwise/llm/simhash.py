"""Near-duplicate groups by SimHash fingerprints, searched with vantage points.

Fingerprints within ``r`` bits of each other agree on at least one of ``r + 1``
bit ranges, so on that range both are equally far from any vantage point: the
triangle bound leaves no slack there.  The distances to fixed vantage points
therefore name a shard in which the two must meet, one shard per range, and the
shards of different ranges overlap.  Inside a shard a vantage-point tree finds
the close pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.components import connected_components, stored
from shelfwise.llm.text import append_columns

SHINGLE_SEED = 42
VANTAGE_POINTS = 8
LEAF = 48
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(text: bytes, shingle: int) -> int:
    """A bit is 1 if more than half of the word shingles' XXH64 values have it; no words give 0."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[: max(1, len(words) - shingle + 1)].tolist()
    stops = (ends - 1)[min(shingle, len(words)) - 1 :].tolist()
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(starts), 1 << 16):
        part = zip(starts[lo : lo + (1 << 16)], stops[lo : lo + (1 << 16)])
        hashes = np.array([digest(joined[a:b], SHINGLE_SEED) for a, b in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle: int, text_col: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, the 64-bit SimHash of each whole text as a long.

    Words are runs without white space, with A-Z in lower case.  A text of
    fewer than ``shingle`` words is one shingle; null or wordless texts get 0.
    """

    def hash_texts(rows: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        for (texts,) in rows:
            raw = texts.fill_null("").cast(pa.binary())
            yield [pa.array([simhash(t.as_py(), shingle) for t in raw], pa.int64())]

    return append_columns(docs, text_col, hash_texts, T.StructType([T.StructField("fingerprint", T.LongType())]))


def _signed(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def shard_keys(fingerprint: Column, radius: int) -> Column:
    """One shard per bit range: its number and the range's distances to the vantage points."""
    points = np.random.default_rng(64).integers(0, 2**63, VANTAGE_POINTS).tolist()
    cuts = [round(i * 64 / (radius + 1)) for i in range(radius + 2)]
    keys = []
    for part, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        mask = F.lit(_signed((1 << hi) - (1 << lo)))
        at = [F.bit_count(fingerprint.bitwiseXOR(F.lit(_signed(p << 1 ^ p >> part))).bitwiseAND(mask)) for p in points]
        keys.append(F.xxhash64(F.lit(part), *at))
    return F.array(*keys)


def bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hamming distance of fingerprints held as signed 64-bit integers."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def close_pairs(points: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of distinct fingerprints within ``radius`` bits, found with a vantage-point tree.

    A node splits its points at the median distance from a vantage point.  By
    the triangle bound, a close pair has both points within the median plus the
    radius, or both beyond the median.
    """
    todo = [points]
    while todo:
        p = todo.pop()
        if len(p) > LEAF:
            far = bits_apart(p, p[:1])
            middle = np.median(far)
            near, beyond = p[far <= middle + radius], p[far > middle]
            if len(near) < 0.9 * len(p):
                todo += [near, beyond]
                continue
        for lo in range(0, len(p), 256):
            i, j = np.nonzero(bits_apart(p[lo : lo + 256, None], p[None, lo:]) <= radius)
            yield p[lo + i[i < j]], p[lo + j[i < j]]


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect every two distinct fingerprints within ``radius`` bits, directly or by a chain."""
    distinct = fingerprints.select("fingerprint").distinct()
    sharded = distinct.select(F.explode(shard_keys(F.col("fingerprint"), radius)).alias("shard"), "fingerprint")

    def search(shard: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
        a, b = [points[:0]], [points[:0]]
        cut = np.flatnonzero(shard[1:] != shard[:-1]) + 1
        starts, ends = np.concatenate([[0], cut]), np.concatenate([cut, [len(shard)]])
        sizes = ends - starts
        small = np.repeat(sizes <= LEAF, sizes)
        for step in range(1, min(LEAF, int(sizes.max()))):
            close = (shard[step:] == shard[:-step]) & small[step:]
            close &= bits_apart(points[step:], points[:-step]) <= radius
            a.append(points[:-step][close])
            b.append(points[step:][close])
        for k in np.flatnonzero(sizes > LEAF):
            parent: dict[int, int] = {}

            def root(x: int) -> int:
                while parent.setdefault(x, x) != x:
                    parent[x] = x = parent[parent[x]]
                return x

            for left, right in close_pairs(points[starts[k] : ends[k]], radius):
                for x, y in zip(left.tolist(), right.tolist()):
                    parent[root(x)] = root(y)
            a.append(np.array(list(parent), np.int64))
            b.append(np.array([root(x) for x in parent], np.int64))
        return pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, points = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            shard = np.concatenate([shard, np.asarray(batch.column(0))])
            points = np.concatenate([points, np.asarray(batch.column(1))])
            whole = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
            if whole:
                yield search(shard[:whole], points[:whole])
                shard, points = shard[whole:], points[whole:]
        if len(shard):
            yield search(shard, points)

    in_order = sharded.repartition("shard").sortWithinPartitions("shard")
    return in_order.mapInArrow(link, "a long, b long").where("a <> b").distinct()


def group_near_duplicates(docs: DataFrame, radius: int, id_col: str = "doc_id") -> DataFrame:
    """``docs``, which must have ``fingerprint``, with ``group_root`` and ``component_id``.

    Documents whose fingerprints differ in ``radius`` bits or fewer are linked,
    and linked documents share a group.  ``component_id`` is the group's
    smallest id, null only if all its ids are null; ``group_root`` names the
    group in any case.  Existing columns of these names are replaced.
    """
    roots = connected_components(fingerprint_links(docs, radius))
    smallest = docs.groupBy("fingerprint").agg(F.min(id_col).alias("smallest"))
    rooted = smallest.join(roots, smallest["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("group_root"), "smallest"
    )
    groups = rooted.groupBy("group_root").agg(F.min("smallest").alias("component_id"))
    facts = rooted.select("fingerprint", "group_root").join(groups, "group_root")
    return docs.drop("group_root", "component_id").join(facts, "fingerprint")


def one_per_group(docs: DataFrame, radius: int, id_col: str = "doc_id") -> DataFrame:
    """The row of smallest id of each near-duplicate group of ``docs``, which must have ``fingerprint``.

    Exactly one row of each group stays, also if ids repeat or are null; null
    ids come last.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    place = F.monotonically_increasing_id().alias("at")
    marked = stored(docs.select(row, "fingerprint", F.col(id_col).alias("id"), place), "marked")
    groups = group_near_duplicates(marked.select("fingerprint", "id", "at"), radius, "id")
    first = groups.groupBy("group_root").agg(F.min(F.struct(F.col("id").isNull(), "id", "at"))["at"].alias("at"))
    return marked.join(first.select("at"), "at", "left_semi").select("row.*")
