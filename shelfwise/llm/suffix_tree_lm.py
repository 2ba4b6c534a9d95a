"""Language-model scores of whole texts from a probabilistic suffix tree.

The tree predicts what comes next from the longest suffix of the text so far
that it keeps as a state.  A context becomes a state if it is frequent enough and
the distribution of what follows it diverges from that of the next shorter
context.  Each state's distribution is smoothed with the one it refines.

The upper part of the tree predicts words: a state is the word before, and what
it has not seen falls back to each word's share of the corpus.  The lower part
spells words that the corpus lacks, byte by byte, after up to ``DEPTH`` bytes.
Word states need a fixed number of occurrences, so the tree grows with the corpus.
Counts of the most frequent words and word pairs are at hand everywhere; those of
all others are joined to the texts that need them.  A word-frequency baseline
comes with the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.components import stored
from shelfwise.llm.text import BYTE_CODES, RollingHash, append_columns

DEPTH = 4
SYMBOL_BITS = 6
SYMBOLS = 1 << SYMBOL_BITS
LEAST_SHARE = 2.0**-17
LEAST_DIVERGENCE = 20.0
COMMON_WORDS = 1 << 18
COMMON_PAIRS = 1 << 21
LEAST_PAIR = 12
STATE = 0x2545F4914F6CDD1D
TEXTS_AT_ONCE = 256
END = b"\n"
END_WORD = -1
WORD, GRAM, BYTE, TEXT = 0, 1, 2, 3
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _symbol(byte: int) -> int:
    """Letters, end, space and the most frequent UTF-8 bytes have symbols of their own; other bytes share some."""
    if 97 <= byte <= 122:
        return byte - 97
    if byte in (10, 32, 0xC3):
        return {10: 26, 32: 27, 0xC3: 28}[byte]
    if 0x80 <= byte < 0xC0:
        return 29 + byte % 32
    return 61 if byte >= 0xC0 else 62 if 48 <= byte <= 57 else 63


SYMBOL_OF = np.array([_symbol(b) for b in range(256)], np.int32)


class Sequences:
    """Some texts as one byte string: each has ``DEPTH`` ends before it, its words joined by one space, and an end."""

    def __init__(self, texts: list[str | None]) -> None:
        words = [(t or "").encode().translate(LOWER).split() for t in texts]
        parts = [END * DEPTH + b" ".join(w) + END for w in words]
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.n_words = np.array([len(w) for w in words], np.int64)
        self.sizes = np.array([len(p) for p in parts], np.int64)
        self.text = np.repeat(np.arange(len(texts)), self.sizes)
        stops = np.cumsum(self.sizes)
        self.told = np.ones(len(self.data), bool)
        for i in range(DEPTH):
            self.told[stops - self.sizes + i] = False

    def contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """For every byte of the texts and their ends: the packed symbols before it, and the byte."""
        symbols = SYMBOL_OF[self.data]
        context = np.zeros(len(symbols), np.int32)
        for back in range(DEPTH, 0, -1):
            context[DEPTH:] = context[DEPTH:] << SYMBOL_BITS | symbols[DEPTH - back : len(symbols) - back]
        return context[self.told], self.data[self.told]

    def words(self, roll: RollingHash) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of every word."""
        inside = np.concatenate([[False], (self.data != 10) & (self.data != 32), [False]])
        edge = np.diff(inside.astype(np.int8))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        hashes = roll.slices(roll.prefixes(BYTE_CODES[self.data]), starts, ends)
        return self.text[starts], (hashes >> np.uint64(1)).astype(np.int64)


def _before(text: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The word before each word of its text; ``END_WORD`` before the first."""
    before = np.full(len(word), END_WORD, np.int64)
    same = text[1:] == text[:-1]
    before[1:][same] = word[:-1][same]
    return before


def _pair_names(before: np.ndarray, word: np.ndarray | int) -> np.ndarray:
    """One hash for two; with ``STATE`` as the second, the name of the first one's state."""
    turned = before.view(np.uint64)
    turned = (turned << np.uint64(21) | turned >> np.uint64(43)).view(np.int64)
    return (turned ^ word) & np.int64(2**63 - 1)


def _pair_name(before: str, word: Column) -> Column:
    """``_pair_names`` as a column."""
    turned = F.shiftleft(before, 21).bitwiseOR(F.shiftrightunsigned(before, 43))
    return turned.bitwiseXOR(word).bitwiseAND(F.lit(2**63 - 1))


def _pack_places(before: np.ndarray, word: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The places of both words in ``names``, which is in order, as one number; -1 if it lacks one."""
    if not len(names):
        return np.full(len(word), -1, np.int64)
    first, second = (np.minimum(np.searchsorted(names, w), len(names) - 1) for w in (before, word))
    return np.where((names[first] == before) & (names[second] == word), first << 31 | second, -1)


def _sequences(texts: pa.Array) -> Iterator[Sequences]:
    for lo in range(0, len(texts), TEXTS_AT_ONCE):
        yield Sequences(texts[lo : lo + TEXTS_AT_ONCE].to_pylist())


def count_corpus(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Counts of all words, grams of ``DEPTH + 1`` symbols, bytes, and texts with words: ``kind``, ``key``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = RollingHash()
        for batch in batches:
            words, grams, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
            seen, worded = np.zeros(256, np.int64), 0
            for s in _sequences(batch.column(0)):
                context, byte = s.contexts()
                gram, n = np.unique(context << SYMBOL_BITS | SYMBOL_OF[byte], return_counts=True)
                grams.append(gram)
                sizes.append(n)
                words.append(s.words(roll)[1])
                seen += np.bincount(byte, minlength=256)
                worded += np.count_nonzero(s.n_words)
            word, n_word = np.unique(np.concatenate(words), return_counts=True)
            gram, at = np.unique(np.concatenate(grams), return_inverse=True)
            n_gram = np.bincount(at, np.concatenate(sizes), len(gram)).astype(np.int64)
            found = np.flatnonzero(seen)
            for kind, key, n in (
                (WORD, word, n_word),
                (WORD, np.array([END_WORD]), np.array([len(batch)])),
                (GRAM, gram, n_gram),
                (BYTE, found, seen[found]),
                (TEXT, np.zeros(1), np.array([worded])),
            ):
                columns = [np.full(len(key), kind, np.int32), key.astype(np.int64), n.astype(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["kind", "key", "n"])

    return docs.select(text_col).mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def state_counts(counts: DataFrame) -> DataFrame:
    """``depth``, ``context``, ``symbol``, ``n`` of the contexts that become states.

    A state holds at least ``LEAST_SHARE`` of all grams, which bounds the
    number of states whatever the corpus, and ``n`` times the divergence of its
    distribution from its parent's is at least ``LEAST_DIVERGENCE``.
    """
    grams = counts.where(F.col("kind") == GRAM)
    depths = F.explode(F.sequence(F.lit(0), F.lit(DEPTH)))
    by_depth = grams.select(depths.alias("depth"), "key", "n").select(
        "depth",
        F.shiftright("key", SYMBOL_BITS).bitwiseAND(F.expr(f"shiftleft(1L, {SYMBOL_BITS} * depth) - 1")).alias("context"),
        F.col("key").bitwiseAND(F.lit(SYMBOLS - 1)).alias("symbol"),
        "n",
    )
    level = by_depth.groupBy("depth", "context", "symbol").agg(F.sum("n").alias("n"))
    total = level.groupBy("depth", "context").agg(F.sum("n").alias("total"))
    every = grams.agg(F.sum("n").alias("every"))
    frequent = total.join(F.broadcast(every), F.col("total") >= F.col("every") * LEAST_SHARE).drop("every")
    level = level.join(frequent, ["depth", "context"])
    parent = level.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("context").alias("suffix"),
        "symbol",
        (F.col("n") / F.col("total")).alias("expected"),
    )
    suffix = F.expr(f"context & (shiftleft(1L, {SYMBOL_BITS} * greatest(depth - 1, 0)) - 1)")
    compared = level.withColumn("suffix", suffix).join(parent, ["depth", "suffix", "symbol"], "left")
    gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("expected")))
    kept = compared.groupBy("depth", "context").agg(gain.alias("gain"))
    kept = kept.where((F.col("depth") == 0) | (F.col("gain") >= LEAST_DIVERGENCE)).select("depth", "context")
    return level.join(kept, ["depth", "context"]).select("depth", "context", "symbol", "n")


def longest_suffixes(names: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By depth: its states, their contexts, and the longest suffix state of every context of that depth.

    A depth's own states enter the last array after it is given out.
    """
    state = np.full(1, len(names), np.int32)
    for depth in range(DEPTH + 1):
        state = np.tile(state, SYMBOLS) if depth else state
        here = np.flatnonzero(names >> (SYMBOL_BITS * DEPTH) == depth)
        own = names[here] & ((1 << (SYMBOL_BITS * DEPTH)) - 1)
        yield here, own, state
        state[own] = here


@dataclass
class SuffixTree:
    """The states' depths and contexts, packed and in order, and each one's log10 chance of every symbol."""

    names: np.ndarray
    logs: np.ndarray
    byte_logs: np.ndarray

    @classmethod
    def build(cls, depth: np.ndarray, context: np.ndarray, symbol: np.ndarray, n: np.ndarray, seen: np.ndarray) -> SuffixTree:
        names, at = np.unique(depth << (SYMBOL_BITS * DEPTH) | context, return_inverse=True)
        counts = np.zeros((len(names) + 1, SYMBOLS))
        counts[at, symbol] = n
        chance = np.full((len(names) + 1, SYMBOLS), 1 / SYMBOLS)
        for here, own, state in longest_suffixes(names):
            kinds = (counts[here] > 0).sum(1, keepdims=True)
            chance[here] = (counts[here] + kinds * chance[state[own]]) / (counts[here].sum(1, keepdims=True) + kinds)
        size = np.bincount(SYMBOL_OF, seen + 1.0, SYMBOLS)
        return cls(names, np.log10(chance).astype(np.float32), np.log10((seen + 1) / size[SYMBOL_OF]).astype(np.float32))

    def states(self) -> np.ndarray:
        """The longest suffix state of every context of full depth."""
        state = np.zeros(0, np.int32)
        for _, _, state in longest_suffixes(self.names):
            pass
        return state

    def spell(self, s: Sequences, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text and log10 chance of each word with the space or end after it; a wordless text has its end alone."""
        context, byte = s.contexts()
        logs = self.logs[states[context], SYMBOL_OF[byte]] + self.byte_logs[byte]
        stop = (byte == 10) | (byte == 32)
        starts = np.flatnonzero(np.concatenate([[True], stop[:-1]]))
        return s.text[s.told][starts], np.add.reduceat(logs, starts, dtype=float)


def _learn(counts: DataFrame) -> SuffixTree:
    states = np.array(state_counts(counts).collect(), np.int64).reshape(-1, 4)
    seen = np.zeros(256)
    for byte, n in counts.where(F.col("kind") == BYTE).select("key", "n").collect():
        seen[byte] = n
    return SuffixTree.build(*states.T, seen)


def _most_frequent(words: DataFrame, most: int) -> np.ndarray:
    """Hash and count, by hash, of the most frequent words: at most ``most``, cut at a frequency."""
    band = F.floor(F.log2("n") * 8)
    held, least = 0, None
    for row in sorted(words.groupBy(band.alias("band")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row["band"]
    if least is None:
        return np.zeros((0, 2), np.int64)
    table = words.where(band >= least).toArrow()
    top = np.column_stack([np.asarray(c, np.int64) for c in table.columns])
    return top[np.argsort(top[:, 0])]


def _count_of(word: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Each word's count in a table of hashes and counts, ordered by hash; 0 for words that it lacks."""
    if not len(table):
        return np.zeros(len(word), np.int64)
    names, counted = table.T
    kinds, which = np.unique(word, return_inverse=True)
    at = np.minimum(np.searchsorted(names, kinds), len(names) - 1)
    return np.where(names[at] == kinds, counted[at], 0)[which]


@dataclass
class Counts:
    """Counts by hash, in order of hash; ``whole`` if no hash with a count of ``LEAST_PAIR`` or more is missing."""

    table: np.ndarray
    whole: bool

    @classmethod
    def most_frequent(cls, words: DataFrame, most: int) -> Counts:
        table = _most_frequent(words, most)
        return cls(table, words.where(F.col("n") >= LEAST_PAIR).count() == np.count_nonzero(table[:, 1] >= LEAST_PAIR))

    def may_pair(self, text: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Whether a word and the one before it may both occur ``LEAST_PAIR`` times, as frequent pairs do."""
        times = _count_of(word, self.table)
        often = (times >= LEAST_PAIR) | ((times == 0) & (not self.whole))
        before = np.concatenate([[True], often[:-1] | (text[1:] != text[:-1])])[: len(often)]
        return often & before


def count_pairs(docs: DataFrame, common: Broadcast[Counts], text_col: str = "text") -> DataFrame:
    """``before``, ``word`` and ``n`` of all pairs of neighbouring words that occur ``LEAST_PAIR`` times or more.

    Two words of the common table travel as one small number made of their
    places in it, ``both``, which halves what is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = RollingHash()
        for batch in batches:
            for s in _sequences(batch.column(0)):
                text, word = s.words(roll)
                asked = common.value.may_pair(text, word)
                before, word = _before(text, word)[asked], word[asked]
                _, first, n = np.unique(_pair_names(before, word), return_index=True, return_counts=True)
                before, word = before[first], word[first]
                both = _pack_places(before, word, common.value.table[:, 0])
                apart = both < 0
                columns = [both, before * apart, word * apart, n.astype(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["both", "before", "word", "n"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = common.value.table[:, 0]
        for batch in batches:
            both, before, word, n = (np.array(c) for c in batch.columns)
            known = both >= 0
            before[known], word[known] = names[both[known] >> 31], names[both[known] & (2**31 - 1)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (before, word, n))), names=["before", "word", "n"])

    pairs = docs.select(text_col).mapInArrow(count, "both long, before long, word long, n long")
    frequent = pairs.groupBy("both", "before", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_PAIR)
    return frequent.mapInArrow(name, "before long, word long, n long")


def word_states(pairs: DataFrame, words: DataFrame, n_all: int) -> DataFrame:
    """The states of one word before, as named counts: ``word`` and ``n``.

    A state is kept if its count times the divergence of what follows it from
    the words' shares of the corpus is at least ``LEAST_DIVERGENCE``.  Each
    of its pairs gives up one occurrence; these and the occurrences outside its
    pairs are the state's own count, the weight of the shares below it.
    """
    before = words.select(F.col("word").alias("before"), F.col("n").alias("n_before"))
    both = pairs.join(before, "before").join(words.withColumnRenamed("n", "n_word"), "word")
    gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("n_before") / F.col("n_word") * n_all))
    left = (F.first("n_before") - F.sum(F.col("n") - 1)).alias("left")
    states = both.groupBy("before").agg(gain.alias("gain"), left).where(F.col("gain") >= LEAST_DIVERGENCE)
    kept = pairs.join(states.select("before"), "before", "left_semi")
    named = kept.select(_pair_name("before", F.col("word")).alias("word"), (F.col("n") - 1).alias("n"))
    return named.union(states.select(_pair_name("before", F.lit(STATE)), "left"))


def score_texts(docs: DataFrame, training: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with log10 probabilities of each whole text under models learnt from all of ``training``.

    A text's tokens are its words, runs without white space with A-Z in lower
    case, and one end.  ``score`` is the suffix tree's log10 probability, in which
    the chance of a new word is the share of words that training saw once;
    ``base_score`` adds log10((c + 1) / (N + V + 1)) over the tokens, where a
    token occurs c times among the N training tokens, V of them distinct.
    ``n_tokens``, ``n_known`` (tokens with c > 0) and ``train_tokens`` (N) come
    with them.  Null counts as empty.  Without training rows both models are
    uniform.  Existing columns of these names are replaced.
    """
    context = docs.sparkSession.sparkContext
    counts = stored(count_corpus(training, text_col), "counts")
    tree = context.broadcast(_learn(counts))
    words = counts.where((F.col("kind") == WORD) & (F.col("n") > 0)).select(F.col("key").alias("word"), "n")
    total = words.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == END_WORD, F.col("n")))).first()
    n_all, n_kinds, ends = (int(x or 0) for x in total)
    worded = int(counts.where(F.col("kind") == TEXT).agg(F.sum("n")).first()[0] or 0)
    new = (words.where("n = 1").count() + 1) / (n_all + 2)
    common = context.broadcast(Counts.most_frequent(words, COMMON_WORDS))
    pairs = stored(count_pairs(training, common, text_col), "pairs")
    states = stored(word_states(pairs, words, n_all), "states")
    common_pairs = context.broadcast(_most_frequent(states, COMMON_PAIRS))
    all_pairs = states.count() == len(common_pairs.value)
    document = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = RollingHash()
        for batch in batches:
            ids, lo = np.asarray(batch.column(0)), 0
            for s in _sequences(batch.column(1)):
                text, word = s.words(roll)
                rare = _count_of(word, common.value.table) == 0
                owners, names = [text[rare]], [word[rare]]
                if not all_pairs:
                    asked = common.value.may_pair(text, word)
                    before = _before(text, word)[asked]
                    for name in (_pair_names(before, word[asked]), _pair_names(before, STATE)):
                        rare = _count_of(name, common_pairs.value) == 0
                        owners.append(text[asked][rare])
                        names.append(name[rare])
                columns = [ids[lo + np.concatenate(owners)], np.concatenate(names)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["document", "word"])
                lo += len(s.sizes)

    once = docs.select(document.alias("document"), F.col(text_col).alias("text"))
    rare = once.mapInArrow(rare_words, "document long, word long")
    rare = rare.join(words if all_pairs else words.union(states), "word")
    facts = rare.groupBy("document").agg(F.collect_set(F.struct("word", "n")).alias("rare"))

    def score(rows: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        roll, spelling = RollingHash(), tree.value.states()
        for texts, rare in rows:
            found = np.column_stack([np.asarray(c, np.int64) for c in rare.flatten().flatten()])
            found = found[np.unique(found[:, 0], return_index=True)[1]]
            columns: list[list[np.ndarray]] = [[np.zeros(0)] for _ in range(5)]
            for s in _sequences(texts):
                text, word = s.words(roll)
                times = _count_of(word, common.value.table) + _count_of(word, found)
                n = len(s.sizes)
                owner, spelt = tree.value.spell(s, spelling)
                worded_rows = s.n_words[owner] > 0
                before = _before(text, word)
                n_before = np.where(before == END_WORD, ends, np.concatenate([[0], times[:-1]])[: len(times)])
                pair, left = (
                    _count_of(name, common_pairs.value) + _count_of(name, found)
                    for name in (_pair_names(before, word), _pair_names(before, STATE))
                )
                # Without a state for the word before, all weight is on the words' own shares.
                back = np.where(left > 0, left / np.maximum(n_before, 1), 1.0)
                share = pair / np.maximum(n_before, 1) + back * (1 - new) * times / max(1, n_all)
                last = np.concatenate([text[1:] != text[:-1], [True]])[: len(text)]
                share *= np.where(last, worded, n_all - ends - worded) / max(1, n_all - ends)
                unseen = np.log10(back * new) + spelt[worded_rows]
                mixed = spelt.copy()
                mixed[worded_rows] = np.maximum(np.log10(share + 10**unseen), unseen)
                n_tokens = s.n_words + 1
                base = np.bincount(text, np.log10(times + 1.0), n) + np.log10(ends + 1)
                made = (
                    n_tokens,
                    np.bincount(text[times > 0], minlength=n) + int(ends > 0),
                    np.full(n, n_all),
                    base - n_tokens * np.log10(n_all + n_kinds + 1),
                    np.bincount(owner, mixed, n),
                )
                for column, part in zip(columns, made):
                    column.append(part)
            yield [pa.array(np.concatenate(c).astype(t)) for c, t in zip(columns, (np.int64,) * 3 + (float,) * 2)]

    kinds = [(name, T.LongType()) for name in ("n_tokens", "n_known", "train_tokens")]
    kinds += [(name, T.DoubleType()) for name in ("base_score", "score")]
    schema = T.StructType([T.StructField(*k) for k in kinds])
    return append_columns(docs, text_col, score, schema, facts, {"document": document})
