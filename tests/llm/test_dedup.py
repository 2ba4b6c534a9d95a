"""De-duplication operators against plain-Python versions of their rules."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from shelfwise.llm import suffix_dedup
from shelfwise.llm.components import connected_components
from shelfwise.llm.simhash import LOWER, add_fingerprints, close_pairs, group_near_duplicates, one_per_group
from shelfwise.llm.suffix_dedup import remove_repeated_strings
from shelfwise.llm.window_dedup import remove_repeated_windows

from tests.llm.rows import documents, odd_documents


def covered(n: int, starts: list[int], width: int) -> list[bool]:
    hit = [False] * n
    for s in starts:
        hit[s : s + width] = [True] * width
    return hit


@pytest.mark.parametrize("large_anchor", [500, 1])
def test_repeated_strings_match_brute_force(spark, monkeypatch, large_anchor):
    monkeypatch.setattr(suffix_dedup, "LARGE_ANCHOR", large_anchor)
    rows = odd_documents()
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    expected = Counter()
    for row, t in zip(rows, texts):
        gone = covered(len(t), [i for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1], 200)
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[row[0], row[1], len(t), sum(gone), spans, kept] += 1
    found = remove_repeated_strings(documents(spark, rows))
    got = Counter((r.doc_id, r.text, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect())
    assert got == expected
    assert found.columns[:6] == ["doc_id", "text", "lang", "score", "document", "ROW"]


def test_repeated_windows_match_brute_force(spark):
    rows = odd_documents()
    plain = sorted({(-1 if r[0] is None else r[0], r[1]) for r in rows if r[0] is not None or r[1]}, key=lambda r: r[0])
    seen, expected = set(), {}
    for doc, text in plain:
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        again = []
        for i in range(len(own) - 19):
            window = tuple(own[i : i + 20])
            if window in seen:
                again.append(i)
            seen.add(window)
        gone = covered(len(own), again, 20)
        expected[doc] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g))
    found = remove_repeated_windows(documents(spark, rows), sketch_bits=16).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.n_removed, r.kept_text) == expected[-1 if r.doc_id is None else r.doc_id]


def test_fingerprints_and_groups_match_brute_force(spark):
    rows = odd_documents()

    def fingerprint(text):
        own = (text or "").encode().translate(LOWER).split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(own[i : i + 3]), 42) for i in range(max(1, len(own) - 2))] if own else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], m, smallest[g]) for r, m, g in zip(rows, marks, group))
    marked = add_fingerprints(documents(spark, rows), shingle=3)
    found = group_near_duplicates(marked, radius=2).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == expected
    kept = one_per_group(marked, radius=2).collect()
    assert sorted(str(r.doc_id) for r in kept) == sorted(str(i) for i in smallest.values())


def test_vantage_point_tree_finds_all_close_pairs():
    rng = np.random.default_rng(1)
    points = rng.integers(-(2**63), 2**63, 300)
    flips = np.left_shift(np.uint64(1), rng.integers(0, 64, (2, 200)).astype(np.uint64)).view(np.int64)
    near = points[:200] ^ flips[0] ^ flips[1]
    points = np.unique(np.concatenate([points, near]))
    found = {frozenset(p) for a, b in close_pairs(points, 2) for p in zip(a.tolist(), b.tolist())}
    i, j = np.nonzero(np.triu(np.bitwise_count((points[:, None] ^ points[None]).view(np.uint64)) <= 2, 1))
    assert found == {frozenset(p) for p in zip(points[i].tolist(), points[j].tolist())}


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_empty_tables(spark):
    empty = documents(spark, odd_documents()).limit(0)
    assert remove_repeated_strings(empty).count() == 0
    assert remove_repeated_windows(empty, sketch_bits=16).count() == 0
    assert one_per_group(add_fingerprints(empty, 3), 2).count() == 0


def test_digest_of_kept_text_is_stable(spark):
    row = [(1, "kept as it is", None, None, None, None)]
    kept = remove_repeated_strings(documents(spark, row)).first().kept
    assert hashlib.sha256(kept).hexdigest() == hashlib.sha256(b"kept as it is").hexdigest()
