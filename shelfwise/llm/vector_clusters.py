"""Centroid clustering of vectors in whole numbers, with zone maps along a Hilbert curve.

Vectors are sorted once along a Hilbert curve through all components and cut
into blocks, each with the smallest and largest value of every component.  In
each round, the distances from a block's box to the centroids leave the few
centroids that can be nearest to any of its vectors; only those are compared
exactly.  Tasks return sums for each centroid, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import stored

BLOCK_ROWS = 256
CURVE_BITS = 2
LARGEST = 2**27


@dataclass
class Clustering:
    """``assigned`` has id, ``cluster`` and ``distance``; ``inertia`` sums the distances of each centroid's vectors."""

    assigned: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve, as rows of bytes, of points whose coordinates have ``bits`` bits.

    The coordinates are turned into the curve's own by undoing its reflections
    and exchanges from the highest bit down; their Gray code, bit by bit over
    all coordinates, is the position.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for row in x:
            turned = (row >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(turned, below, swap)
            row ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[-1])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    planes = [(x.T >> bit) & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes, axis=1).astype(np.uint8), axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest, ties included, to a point of the box."""
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((outside**2).sum(1) <= (farthest**2).sum(1).min())


def nearest(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector of a block, the smaller number on ties, and its squared distance."""
    near = candidates(low, high, centroids)
    apart = np.stack([((vectors - c) ** 2).sum(1) for c in centroids[near]], axis=1)
    best = apart.argmin(1)
    return near[best], apart[np.arange(len(vectors)), best]


def zone_blocks(rows: DataFrame, length: int) -> DataFrame:
    """Blocks of vectors that are neighbours on the Hilbert curve, with their boxes; ``rows`` has ``id`` and ``v``."""

    def matrix(column: pa.ListArray) -> np.ndarray:
        return np.asarray(column.flatten()).reshape(-1, length)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                v = matrix(batch.column(0))
                if np.abs(v).max() >= LARGEST:
                    raise ValueError(f"scaled components must be below {LARGEST}")
                yield pa.RecordBatch.from_pydict({"at": np.arange(length), "low": v.min(0), "high": v.max(0)})

    ends = rows.select("v").mapInArrow(bound, "at long, low long, high long").groupBy("at")
    box = sorted(ends.agg(F.min("low"), F.max("high")).collect())
    low, high = (np.array([row[i] for row in box], np.int64) for i in (1, 2))

    def add_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch.column(1))
            cells = ((v - low) << CURVE_BITS) // np.maximum(high - low + 1, 1)
            keys = [k.tobytes() for k in hilbert_keys(cells, CURVE_BITS)]
            packed = [x.tobytes() for x in v.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(packed, pa.binary())], names=["id", "key", "v"]
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(lo, BLOCK_ROWS)
                v = np.frombuffer(b"".join(part.column(1).to_pylist()), np.int32).reshape(-1, length)
                columns = [pa.array([part.column(0).to_pylist()], pa.list_(pa.int64()))]
                columns += [pa.array([x.tobytes()], pa.binary()) for x in (v, v.min(0), v.max(0))]
                yield pa.RecordBatch.from_arrays(columns, names=["ids", "vectors", "low", "high"])

    keyed = rows.mapInArrow(add_key, "id long, key binary, v binary")
    # Equal vectors may be a large part of the table; the id parts them.
    in_order = keyed.repartitionByRange("key", "id").sortWithinPartitions("key", "id").select("id", "v")
    return in_order.mapInArrow(pack, "ids array<long>, vectors binary, low binary, high binary")


def cluster_vectors(
    vectors: DataFrame,
    length: int,
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clustering:
    """Cluster the vectors of exactly ``length`` components around ``clusters`` centroids, in whole numbers.

    Components become ``floor(scale * x)`` and must then be below 2**27 in size.
    Vectors that are null, of another length, or hold a null or non-finite
    component take no part.  The first centroids are the vectors whose
    ``seed:id`` has the smallest SHA-256.  Each round assigns every vector to
    the nearest centroid, the smaller number on ties, and moves each centroid
    to the mean of its vectors, rounded down; one without vectors stays.
    Repeated rows count each; rows without an id are clustered but never start
    a cluster.  With fewer vectors than clusters there are fewer clusters, and
    with none no rows.
    """
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size(value) == length) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.transform(value, lambda x: F.floor(x * scale)).alias("v")
    )
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = kept.where("id is not null").orderBy(place, "v").limit(clusters)
    centroids = [list(row["v"]) for row in start.collect()]
    if not centroids:
        return Clustering(kept.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), [], [])
    blocks = stored(zone_blocks(kept, length), "zones")

    def assigned(batches: Iterator[pa.RecordBatch], at: np.ndarray) -> Iterator[tuple]:
        for batch in batches:
            for ids, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                v, low, high = (np.frombuffer(p, np.int32).astype(np.int64) for p in packed)
                v = v.reshape(-1, length)
                yield ids, v, *nearest(v, low, high, at)

    def totals(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectors, summed distances and summed components of each centroid."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(at), length + 2), np.int64)
            for _, v, cluster, distance in assigned(batches, at):
                np.add.at(sums, cluster, np.column_stack([np.ones_like(distance), distance, v]))
            cluster, column = np.nonzero(sums)
            yield pa.RecordBatch.from_pydict({"cluster": cluster, "at": column, "total": sums[cluster, column]})

        sums = np.zeros((len(at), length + 2), object)
        parts = blocks.mapInArrow(add, "cluster long, at long, total long").groupBy("cluster", "at")
        for cluster, column, total in parts.agg(F.sum("total")).collect():
            sums[cluster, column] = total
        return sums[:, 0], sums[:, 1], sums[:, 2:]

    at = np.array(centroids, np.int64)
    for _ in range(rounds):
        n, _, sums = totals(at)
        moved = np.array([s // k if k else c for k, s, c in zip(n, sums, at)], np.int64)
        if (moved == at).all():
            break
        at = moved

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned(batches, at):
            columns = [pa.array(ids, pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])

    found = blocks.mapInArrow(name, "id long, cluster int, distance long").withColumnRenamed("id", id_col)
    return Clustering(found, at.tolist(), [int(d) for d in totals(at)[1]])
