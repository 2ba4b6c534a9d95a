"""Jaccard groups, importance resampling and vector clusters against plain-Python versions of their rules."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from shelfwise.llm import jaccard_join, queries
from shelfwise.llm.jaccard_join import group_similar, leader_pairs
from shelfwise.llm.resampling import resample
from shelfwise.llm.simhash import LOWER
from shelfwise.llm.vector_clusters import candidates, cluster_vectors, hilbert_keys, nearest

from tests.llm.rows import documents, odd_documents, words


def shingle_set(text, n):
    own = (text or "").encode().translate(LOWER).split()
    return frozenset(tuple(own[i : i + n]) for i in range(max(1, len(own) - n + 1))) if own else frozenset()


def near_copies(seed: int = 8) -> list[tuple]:
    """Chains and bundles of texts that differ in a few words, some just above and some just below the threshold."""
    rng = random.Random(seed)
    rows = odd_documents()
    for base_words in (12, 30, 200):
        text = words(rng, base_words).split()
        for i in range(30):
            own = text.copy()
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = f"n{rng.randrange(10**6)}"
            rows.append((1000 + len(rows), " ".join(own), None, None, None, None))
            if i % 5 == 0:
                text = own
    return rows


@pytest.mark.parametrize("shingle, percent, block_rows", [(3, 90, 1000), (2, 70, 7), (1, 100, 3)])
def test_similar_groups_match_brute_force(spark, monkeypatch, shingle, percent, block_rows):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block_rows)
    rows = near_copies()
    sets = [shingle_set(r[1], shingle) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    found = group_similar(documents(spark, rows), shingle, percent, order_bits=8)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert Counter(map(tuple, found.collect())) == expected


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_a_plain_version(spark, longest):
    rows, buckets = odd_documents(), 50
    wanted = ["w1 w2, w3", None, "", "W1  w2 é"]

    def features(text):
        own = WORD.findall((text or "").encode().translate(LOWER).decode())
        runs = [" ".join(own[i : i + n]) for n in range(1, longest + 1) for i in range(len(own) - n + 1)]
        return len(own), [crc32(r.encode()) % buckets for r in runs]

    own = [features(r[1]) for r in rows]
    s = Counter(b for _, f in own for b in f)
    t = Counter(b for w in wanted for b in features(w)[1])
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)
    ]
    expected = []
    for (doc, *_), (n, f) in zip(rows, own):
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        expected.append((doc, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    found = resample(
        documents(spark, rows), spark.createDataFrame([(w,) for w in wanted], "text string"),
        percent=40, longest_run=longest, buckets=buckets, least_words=5,
    ).collect()
    assert Counter((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in found) == Counter(expected)
    enough = sorted((-e[4], -1 if e[0] is None else e[0]) for e in expected if e[1] >= 5)
    drawn = sorted((r["rank"], -r.score, -1 if r.doc_id is None else r.doc_id) for r in found if r["rank"])
    assert [d[0] for d in drawn] == list(range(1, len(enough) * 40 // 100 + 1))
    assert [d[1:] for d in drawn] == enough[: len(drawn)]


def test_hilbert_neighbours_touch():
    for dims, bits in ((2, 4), (3, 3)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        order = np.lexsort(hilbert_keys(grid, bits).T[::-1])
        assert (np.abs(np.diff(grid[order], axis=0)).sum(1) == 1).all()


def test_boxes_never_lose_the_nearest_centroid():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-50, 50, (20, 3))
    for _ in range(50):
        v = rng.integers(-50, 50, (1, 3)) + rng.integers(-5, 5, (30, 3))
        apart = ((v[:, None] - centroids) ** 2).sum(2)
        cluster, distance = nearest(v, v.min(0), v.max(0), centroids)
        assert (cluster == apart.argmin(1)).all() and (distance == apart.min(1)).all()
    assert len(candidates(v.min(0), v.max(0), centroids)) < 20


def test_clusters_match_plain_lloyd_rounds(spark):
    rng = random.Random(6)
    rows = [(i, [rng.choice([-0.5, 0.25, 1.0]) + rng.random() / 8 for _ in range(4)]) for i in range(300)]
    rows += [rows[3], rows[3], (None, [0.5] * 4), (901, None), (902, [1.0]), (903, [None] * 4), (904, [math.inf] * 4), (905, [])]
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 4 and all(x is not None and x < 9 for x in v)]
    named = [k for k in kept if k[0] is not None]
    at = [v for _, v in sorted(named, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:5]]

    def assign():
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in at] for _, v in kept]
        return [(min(range(5), key=d.__getitem__), min(d)) for d in apart]

    for _ in range(3):
        own = [[v for (_, v), (c, _) in zip(kept, assign()) if c == k] for k in range(5)]
        at = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, at)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = cluster_vectors(vectors, length=4, clusters=5, rounds=3)
    assert found.centroids == at
    assert Counter(map(tuple, found.assigned.collect())) == Counter((i, *a) for (i, _), a in zip(kept, assign()))
    assert found.inertia == [sum(d for c, d in assign() if c == k) for k in range(5)]
    assert cluster_vectors(vectors.limit(0), length=4).assigned.count() == 0


def test_empty_tables_and_published_columns(spark, tmp_path):
    empty = documents(spark, odd_documents()).limit(0)
    assert group_similar(empty, order_bits=8).count() == 0
    assert resample(empty, empty).count() == 0
    documents(spark, [r for r in odd_documents() if r[0] is not None]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "w1 w2")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, [i / 9] * 64) for i in range(8)], "vec_id long, embedding array<double>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.similar_document_groups(spark, str(tmp_path)).columns == ["doc_id", "n_shingles", "component_id"]
    drawn = queries.benchmark_like_documents(spark, str(tmp_path))
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"] and drawn.count() == len(odd_documents()) - 1
    row = queries.vector_clusters(spark, str(tmp_path)).where("vec_id = 0").first()
    assert (row.distance, row.cluster_inertia) == (0, 0) and len(row.centroid_sha256) == 64


def test_a_set_meets_one_leader_however_many_buckets_it_is_in(spark):
    # Bucket g lacks set g, and its n-gram comes first in set g + 1.
    rows = [(g, 0, s, (s - g) % 6, 100, s, 0) for g in range(6) for s in range(6) if s != g]
    buckets = spark.createDataFrame(rows, "gram long, block long, set long, place long, size long, root long, others long")
    pairs = leader_pairs(buckets, 80).collect()
    assert {s for pair in pairs for s in pair} == set(range(6))
    assert len(pairs) <= 6
