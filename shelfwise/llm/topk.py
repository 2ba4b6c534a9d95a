"""Exact top-k search by integer inner product, with MaxScore.

A vector's components are its terms, and a shard of vectors keeps one posting
list a term.  For each query, the terms are ordered by how much they can add to
a score.  Those that cannot lift any vector to the ``k``-th best score seen so
far, even together, are non-essential.  The other terms' postings are traversed
for all of the shard's vectors, and non-essential ones are looked up only for
vectors that can still reach that score.  Shards then merge their lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARD_ROWS = 4096
QUERY_ROWS = 512
EXACT_SINGLE = 2.0**23
STEP = 8


def _narrow(block: np.ndarray) -> np.ndarray:
    """Whole numbers in the shortest signed type that holds them all."""
    low, high = block.min(), block.max()
    kinds = (np.int8, np.int16, np.int32)
    return block.astype(next((k for k in kinds if np.iinfo(k).min <= low and high <= np.iinfo(k).max), np.int64))


def _unpacked(ids: bytes, block: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components of a packed block."""
    names = np.frombuffer(ids, np.int64)
    return names, np.frombuffer(block, f"i{len(block) // (len(names) * length)}").reshape(-1, length)


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Blocks of up to ``size`` rows: packed ids, and components packed as small as they fit, with the vectors' length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = np.asarray(batch.column(0)), batch.column(1)
            lengths = np.asarray(vectors.value_lengths())
            starts = np.concatenate([[0], np.cumsum(lengths)])
            flat = np.asarray(vectors.flatten())
            for length in np.unique(lengths[lengths > 0]):
                same = np.flatnonzero(lengths == length)
                for lo in range(0, len(same), size):
                    rows = same[lo : lo + size]
                    block = flat[starts[rows][:, None] + np.arange(length)]
                    columns = {f"{name}_ids": [ids[rows].tobytes()], name: [_narrow(block).tobytes()]}
                    yield pa.RecordBatch.from_pydict({"length": pa.array([length], pa.int64()), **columns})

    return rows.mapInArrow(pack, f"length long, {name}_ids binary, {name} binary")


@dataclass
class Shard:
    """Some vectors by term, with each term's smallest and largest component."""

    postings: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Shard:
        return cls(np.ascontiguousarray(vectors.T), vectors.min(0), vectors.max(0))

    def max_score(self, query: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of every vector that can be among the best ``k``; ``own`` rows take no part."""
        n_terms, n_rows = self.postings.shape
        if n_rows - len(own) <= k:
            rows = np.setdiff1d(np.arange(n_rows), own)
            return rows, query @ self.postings[:, rows]
        ends = query * self.low, query * self.high
        least, most = np.minimum(*ends), np.maximum(*ends)
        order = np.argsort(least - most, kind="stable")
        # What the terms from each place on can add at most, and those before it at least.
        rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
        base = np.append(0, np.cumsum(least[order]))

        def traverse(lo: int, hi: int) -> np.ndarray:
            return query[order[lo:hi]] @ self.postings[order[lo:hi]]

        def kth_best(partial: np.ndarray) -> float:
            """A score that ``k`` vectors reach: the lowest of those that lead so far."""
            lead = np.argpartition(partial, -k)[-k:]
            return (query @ self.postings[:, lead]).min()

        first = min(STEP, n_terms)
        score = traverse(0, first)
        score[own] = -np.inf
        threshold = kth_best(score)
        essential = min(n_terms, max(first, np.count_nonzero(base + rest >= threshold)))
        if essential > first:
            score = score + traverse(first, essential)
            threshold = max(threshold, kth_best(score))
        rows = np.arange(n_rows)
        for lo in range(essential, n_terms, STEP):
            open_rows = score + rest[lo] >= threshold
            rows, score = rows[open_rows], score[open_rows]
            terms = order[lo : lo + STEP]
            score = score + query[terms] @ self.postings[np.ix_(terms, rows)]
        best = score >= threshold
        return rows[best], score[best]


def top_k(
    vectors: DataFrame, queries: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best vectors for every id that ``queries`` picks.

    Components become ``floor(scale * x)``; the score is their inner product.
    Every row but the query's own id is a candidate; ties go to the smaller id,
    and all candidates are returned if there are fewer than ``k``.  Vectors
    that are null or empty or hold a null or non-finite component take no
    part, nor do rows without an id; vectors meet only others of their length.
    Repeated rows are candidates each, but an id is searched for once: if its
    rows differ, with the vector that comes first in order.
    """
    value = F.col(vector_col).cast("array<double>")
    usable = F.col(id_col).isNotNull() & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    whole = F.transform(value, lambda x: F.floor(x * scale))
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), whole.alias("v"), queries.alias("asked"))
    shards = _packed(rows.select("id", "v"), SHARD_ROWS, "shard")
    once = rows.where("asked AND size(v) > 0").groupBy("id").agg(F.min("v").alias("v"))
    asked = _packed(once, QUERY_ROWS, "query")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                length, *packed = (c[i].as_py() for c in batch.columns)
                (ids, v), (wanted, q) = _unpacked(*packed[:2], length), _unpacked(*packed[2:], length)
                largest = float(max(v.max(), -float(v.min()))) * float(max(q.max(), -float(q.min()))) * length
                kind = np.float32 if largest < EXACT_SINGLE else np.float64 if largest < 2.0**52 else object
                shard, found = Shard.of(v.astype(kind)), []
                for name, one in zip(wanted, q.astype(kind)):
                    at, score = shard.max_score(one, k, np.flatnonzero(ids == name))
                    first = np.lexsort((ids[at], -score))[:k]
                    found.append((np.full(len(first), name), ids[at][first], score[first].astype(np.int64)))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    # The queries are a stated set: each of their blocks goes to every lane, and meets each of the lane's shards once.
    lanes = 2 * (vectors.count() // SHARD_ROWS + 1)
    dealt = shards.withColumn("lane", F.pmod(F.xxhash64("shard_ids"), F.lit(lanes)))
    copies = asked.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))
    dealt, copies = (side.repartition(lanes, "lane", "length") for side in (dealt, copies))
    pairs = dealt.join(copies, ["lane", "length"]).select("length", "shard_ids", "shard", "query_ids", "query")
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
