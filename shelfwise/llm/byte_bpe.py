"""Byte-level BPE: texts to token ids and back, by the ranks of a public vocabulary file.

A text is cut by the vocabulary's split pattern.  A pre-token that is itself in
the vocabulary gets its id from a minimal perfect hash; any other one is merged
pair by pair, lowest rank first, with a heap over linked bytes.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import os
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.llm.text import BYTE_CODES, RollingHash, append_columns, mix

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_BYTES = 32 << 20
ENTRY_BYTES = 200
PART_BYTES = 4 << 20
TEXTS_AT_ONCE = 64


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a ``.tiktoken`` rank file, by id."""
    with open(path, "rb") as f:
        pairs = [line.split() for line in f if line.strip()]
    tokens: list[bytes] = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _hash_tokens(tokens: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(t) for t in tokens], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    roll = RollingHash()
    prefixes = roll.prefixes(BYTE_CODES[np.frombuffer(b"".join(tokens), np.uint8)])
    return roll.slices(prefixes, starts, ends)


class PerfectHash:
    """Minimal perfect hash: each of n known tokens has a slot of its own among n slots.

    Tokens fall into buckets; each bucket, largest first, gets the first seed
    that sends all its tokens to free slots.  Buckets of one token take the
    slots left over and store the slot itself.
    """

    def __init__(self, tokens: list[bytes]) -> None:
        self.n, self.buckets = len(tokens), max(1, len(tokens) // 2)
        hashes = _hash_tokens(tokens)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        self.seed = np.zeros(self.buckets, np.int64)
        self.ids = np.zeros(self.n, np.int64)
        taken = np.zeros(self.n, bool)
        for g in sorted((g for g in groups if len(g) > 1), key=len, reverse=True):
            for first in itertools.count(0, 32):
                tried = np.sort(self._slots(hashes[g], np.arange(first, first + 32)[:, None]), axis=1)
                fits = ~taken[tried].any(1) & (tried[:, 1:] != tried[:, :-1]).all(1)
                if fits.any():
                    break
            seed = first + int(fits.argmax())
            slots = self._slots(hashes[g], seed)
            taken[slots], self.ids[slots], self.seed[bucket[g[0]]] = True, g, seed
        singles = np.array([g[0] for g in groups if len(g) == 1], np.int64)
        free = np.flatnonzero(~taken)
        self.ids[free] = singles
        self.seed[bucket[singles]] = -1 - free

    def _slots(self, hashes: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
        step = np.asarray(seeds).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return (mix(hashes ^ step) % np.uint64(self.n)).astype(np.int64)

    def candidates(self, tokens: list[bytes]) -> np.ndarray:
        """The one id that each token can have; the caller compares the bytes."""
        hashes = _hash_tokens(tokens)
        seed = self.seed[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        return self.ids[np.where(seed < 0, -1 - seed, self._slots(hashes, np.maximum(seed, 0)))]


def merge_table(tokens: list[bytes]) -> list[dict[int, int]]:
    """By left token: for each right token with which it makes a token, that token."""
    ranks = {t: i for i, t in enumerate(tokens)}
    table: list[dict[int, int]] = [{} for _ in tokens]
    for token, i in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                table[left][right] = i
    return table


def merge_bytes(word: bytes, byte_ids: list[int], table: list[dict[int, int]]) -> list[int]:
    """Ids of one pre-token: merge the adjacent pair of lowest rank, leftmost first, until no pair is a token.

    The parts form a linked list over byte positions.  A heap entry joins a
    pair's merged id, which is its rank, with its left position; entries whose
    pair has changed since are skipped.
    """
    n = len(word)
    ids = [byte_ids[b] for b in word]
    pairs = enumerate(zip(ids, ids[1:]))
    heap = [rank * n + i for i, (a, b) in pairs if (rank := table[a].get(b)) is not None]
    if not heap:
        return ids
    heapq.heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        rank, i = divmod(heapq.heappop(heap), n)
        j = after[i]
        if j >= n or ids[i] < 0 or table[ids[i]].get(ids[j]) != rank:
            continue
        ids[i], ids[j] = rank, -1
        after[i] = j = after[j]
        if j < n:
            before[j] = i
            if (r := table[rank].get(ids[j])) is not None:
                heapq.heappush(heap, r * n + i)
        j = before[i]
        if j >= 0 and (r := table[ids[j]].get(rank)) is not None:
            heapq.heappush(heap, r * n + j)
    return [i for i in ids if i >= 0]


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    split_pattern: str = SPLIT_PATTERN,
    keep_text: bool = True,
    check: bool = False,
) -> DataFrame:
    """``docs`` with ``token_ids``, each text's ids as packed little-endian unsigned 32-bit integers, and ``n_tokens``.

    No special tokens are produced or recognised.  A null or empty text has no
    tokens.  Rows are independent: repeated rows give repeated results.  With
    ``check``, the ids are decoded again, and ``exact`` says whether that gives
    the text's bytes.  Without ``keep_text`` the texts are left out.
    """
    tokens = read_ranks(ranks_path)
    table = PerfectHash(tokens)

    def encode(rows: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        split = regex.compile(split_pattern).findall
        merges = merge_table(tokens)
        byte_ids = [tokens.index(bytes([b])) for b in range(256)]
        # Words seen lately, and those seen before them: a word in use is not merged again when the oldest are dropped.
        merged: dict[str, bytes] = {}
        older: dict[str, bytes] = {}
        held = 0
        for (texts,) in rows:
            ids: list[bytes] = []
            for lo in range(0, len(texts), TEXTS_AT_ONCE):
                words = [split(t or "") for t in texts[lo : lo + TEXTS_AT_ONCE].to_pylist()]
                added = set().union(*words).difference(merged)
                known = added & older.keys()
                merged.update((w, older[w]) for w in known)
                new = list(added - known)
                raw = [w.encode() for w in new]
                for w, b, i in zip(new, raw, table.candidates(raw).tolist()):
                    found = [i] if tokens[i] == b else merge_bytes(b, byte_ids, merges)
                    merged[w] = pack(f"<{len(found)}I", *found)
                ids += [b"".join(map(merged.__getitem__, w)) for w in words]
                held += sum(ENTRY_BYTES + 4 * len(w) + len(merged[w]) for w in added)
                if held > KNOWN_BYTES // 2:
                    older, merged, held = merged, {}, 0
            made = [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
            if check:
                pairs = zip(ids, texts)
                made.append(pa.array([bytes_of(x, tokens) == (t.as_py() or "").encode() for x, t in pairs], pa.bool_()))
            yield made

    schema = T.StructType().add("token_ids", "binary").add("n_tokens", "long")
    if check:
        schema = schema.add("exact", "boolean")
    return append_columns(docs, text_col, encode, schema, keep_text=keep_text, part_bytes=PART_BYTES)


def bytes_of(packed_ids: bytes | None, tokens: list[bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed_ids or b"", "<u4").tolist()))


def decode_ids(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the UTF-8 bytes that each row's packed ids stand for; null ids give no bytes."""
    tokens = read_ranks(ranks_path)

    def decode(rows: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        for (column,) in rows:
            yield [pa.array([bytes_of(x.as_py(), tokens) for x in column], pa.binary())]

    schema = T.StructType([T.StructField("decoded", T.BinaryType())])
    return append_columns(docs, ids_col, decode, schema, part_bytes=PART_BYTES)


def ranks_file(folder: str | None = None) -> str:
    """The 50k byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
