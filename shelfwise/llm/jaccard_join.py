"""Groups of documents with nearly the same word n-grams: an exact Jaccard join by vertical partitioning.

All n-grams have one global order, rare ones first.  It is cut into fragments,
so that every document's set falls into segments, one for each fragment.  The
overlap of two documents is counted segment by segment and summed per pair.

Which pairs to count follows from the same order: two sets that are similar
enough share one of their first n-grams.  Documents that hold such an n-gram
form a bucket.  Each document first meets a leader of its buckets, twice; after
that, only documents that are still in different groups are compared.  A bucket of near copies
therefore costs about one comparison for each of its documents, not for each
pair.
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
from shelfwise.llm.simhash import LOWER
from shelfwise.llm.text import BYTE_CODES, RollingHash, TextBlock, append_columns, text_blocks, word_spans

LOWER_BYTES = np.frombuffer(LOWER, np.uint8)
FRAGMENTS = 8
SLICES = 64
BLOCK_ROWS = 1000
SALTS = 16
SEEN_SETS = 100_000
MARK_BITS = 512
LEVEL = 8


def shingle_hashes(block: TextBlock, roll: RollingHash, shingle: int) -> Iterator[np.ndarray]:
    """For each text, the hashes of its word n-grams, repeats included; a shorter text is one n-gram, no words none."""
    lowered = TextBlock(LOWER_BYTES[block.data], block.offsets)
    starts, ends, first = word_spans(lowered)
    words = roll.slices(roll.prefixes(BYTE_CODES[lowered.data]), starts, ends)
    prefixes = roll.prefixes(words)
    for lo, hi in zip(first[:-1], first[1:]):
        width = min(shingle, hi - lo)
        at = np.arange(lo, hi - width + 1 if width else lo)
        yield roll.slices(prefixes, at, at + width)


class GlobalOrder:
    """The order of all n-grams: by how often their cell of a count sketch was hit, then by hash.

    Counts are kept as rounded logarithms, one byte a cell.  The order is the
    same for all documents whatever the sketch holds, so its size affects speed
    only.
    """

    def __init__(self, levels: np.ndarray) -> None:
        self.levels = levels
        self.shift = np.uint64(65 - len(levels).bit_length())
        self.weight = np.bincount(levels, minlength=256) * (2.0 ** (np.arange(256) / LEVEL) - 1)
        self.before = np.cumsum(self.weight) - self.weight

    def sort(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-grams in global order, and their cells' levels."""
        grams = np.unique(grams)
        often = self.levels[grams >> self.shift]
        order = np.argsort(often, kind="stable")
        return grams[order], often[order]

    def fragment(self, grams: np.ndarray, often: np.ndarray) -> np.ndarray:
        """The fragment of each n-gram; the cuts part the corpus into about equal numbers of n-grams."""
        place = self.before[often] + self.weight[often] * (grams / 2.0**64)
        return np.minimum(place * FRAGMENTS / max(1.0, self.weight.sum()), FRAGMENTS - 1).astype(np.int64)


def count_order(docs: DataFrame, shingle: int, text_col: str, order_bits: int) -> GlobalOrder:
    """Count the n-grams of all documents into ``2 ** order_bits`` cells; tasks send slices of their cells to be summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll, shift = RollingHash(), np.uint64(64 - order_bits)
        counts = np.zeros(1 << order_bits, np.uint32)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                grams = np.concatenate(list(shingle_hashes(block, roll, shingle)))
                cells, hits = np.unique(grams >> shift, return_counts=True)
                counts[cells] += hits.astype(np.uint32)
        if counts.any():
            parts = [p.astype(np.min_scalar_type(p.max())) for p in np.split(counts, SLICES)]
            columns = [np.arange(SLICES), [p.itemsize for p in parts], [p.tobytes() for p in parts]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["slice", "width", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, width, cells in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, 0) + np.frombuffer(cells, f"u{width}").astype(np.int64)
        levels = [np.round(LEVEL * np.log2(1 + s)).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(levels, pa.binary())], names=["slice", "cells"])

    sent = docs.select(text_col).mapInArrow(count, "slice long, width long, cells binary")
    total = np.zeros((SLICES, (1 << order_bits) // SLICES), np.uint8)
    for row in sent.repartition(SLICES // 4, "slice").mapInArrow(add, "slice long, cells binary").collect():
        total[row["slice"]] = np.frombuffer(row["cells"], np.uint8)
    return GlobalOrder(total.ravel())


def only_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sorted by their first column, whose value occurs again; those at a partition's ends may do so elsewhere."""
    held: list[pa.RecordBatch] = []
    linked = True
    for batch in batches:
        if len(batch):
            rows = pa.concat_batches([*held, batch])
            value = np.asarray(rows.column(0))
            same = value[1:] == value[:-1]
            before = np.concatenate([[linked], same])
            yield rows.slice(0, len(rows) - 1).filter(pa.array(before[:-1] | same))
            held, linked = [rows.slice(len(rows) - 1)], before[-1]
    yield from held


def set_key(grams: np.ndarray) -> int:
    """What names a set of n-grams: 64 bits, like the n-grams themselves, as a signed number."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63


def parity_marks(grams: np.ndarray) -> list[int]:
    """A bit for each of ``MARK_BITS`` cells: whether it holds an odd number of the set's n-grams.

    Two sets' marks differ in at most as many bits as the sets do in n-grams.
    """
    odd = np.bincount((grams & np.uint64(MARK_BITS - 1)).astype(np.int64), minlength=MARK_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def near_marks(a: str, b: str, words: int, percent: int) -> Column:
    """Whether the first ``words`` longs of two sets' marks differ in no more bits than similar sets may."""
    apart = sum((F.bit_count(F.col(f"{a}.marks")[i].bitwiseXOR(F.col(f"{b}.marks")[i])) for i in range(words)), F.lit(0))
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    return apart <= sizes - 2 * least_overlap(F.col(f"{a}.size"), F.col(f"{b}.size"), percent)


def least_overlap(size: Column, other: Column, percent: int) -> Column:
    """How many n-grams sets of these sizes must share to be ``percent`` similar."""
    return F.ceil(percent * (size + other) / (100 + percent))


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar enough if the bucket's n-gram is the first that they share."""
    size, other = F.col(f"{a}.size"), F.col(f"{b}.size")
    rest = F.least(size - F.col(f"{a}.place"), other - F.col(f"{b}.place"))
    return (100 * F.least(size, other) >= percent * F.greatest(size, other)) & (
        rest >= least_overlap(size, other, percent)
    )


def with_groups(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """``buckets`` with the group that each set belongs to so far, as ``root``, and how many others the group has."""
    others = roots.groupBy("root").agg(F.count("*").alias("others"))
    members = roots.join(others, "root").select(F.col("node").alias("set"), "root", "others")
    known = members.union(others.select("root", "root", "others"))
    return buckets.join(known, "set", "left").withColumns(
        {"root": F.coalesce("root", "set"), "others": F.coalesce("others", F.lit(0))}
    )


def leader_pairs(grouped: DataFrame, percent: int) -> DataFrame:
    """Each set beside one leader of another group: of the leaders of its bucket blocks, the one that it meets most often.

    A block is led by a set of its largest group, the one in which the block's
    n-gram comes first.  Near copies have rare n-grams of their own before
    those that they share, so most others of the block are similar to this set.
    """
    order = F.struct("others", (-F.col("place")).alias("early"), "set")
    first = grouped.groupBy("gram", "block").agg(F.max_by(F.struct("set", "size", "place", "root"), order).alias("first"))
    both = grouped.alias("b").join(first.select("gram", "block", "first.*").alias("a"), ["gram", "block"])
    met = both.where((F.col("a.root") != F.col("b.root")) & may_link("a", "b", percent)).groupBy(
        F.col("a.set").alias("leader"), F.col("b.set").alias("set")
    )
    led = met.agg(F.count("*").alias("n")).groupBy("set").agg(F.max_by("leader", F.struct("n", "leader")).alias("leader"))
    return led.select(F.least("set", "leader").alias("a"), F.greatest("set", "leader").alias("b")).distinct()


def pairs_between_groups(buckets: DataFrame, roots: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Every pair of sets that share a bucket but no group yet.

    The sets outside a bucket's largest group visit all blocks of the bucket;
    the largest group's own sets, which may be a large part of the corpus, stay
    where they are.
    """
    grouped = with_groups(buckets, roots).drop("others")
    shares = grouped.groupBy("gram", "root").agg(F.count("*").alias("n"))
    mixed = shares.groupBy("gram").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("groups"))
    blocks = buckets.select("gram", "block").distinct().join(mixed.where("groups > 1"), "gram")
    short = marks.select("set", F.slice("marks", 1, 2).alias("marks"))
    open_sets = stored(grouped.join(blocks, ["gram", "block"]).join(short, "set"), "open-sets")
    visitors = open_sets.where("root <> main").drop("block").join(
        open_sets.select("gram", "block").distinct(), "gram"
    )
    both = open_sets.alias("a").join(visitors.alias("b"), ["gram", "block"])
    apart = F.col("a.root") != F.col("b.root")
    return both.where(apart & may_link("a", "b", percent) & near_marks("a", "b", 2, percent)).select(
        F.least("a.set", "b.set").alias("a"), F.greatest("a.set", "b.set").alias("b")
    ).distinct()


def similar_pairs(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs whose overlap, summed over all fragments, is at least ``percent`` of their union."""
    a = segments.select(F.col("set").alias("a"), "fragment", F.col("grams").alias("a_grams"), F.col("size").alias("a_size"))
    b = segments.select(F.col("set").alias("b"), "fragment", F.col("grams").alias("b_grams"), F.col("size").alias("b_size"))
    partial = pairs.join(b, "b").join(a, ["a", "fragment"]).select(
        "a", "b", (F.col("a_size") + F.col("b_size")).alias("sizes"), F.size(F.array_intersect("a_grams", "b_grams")).alias("shared")
    )
    summed = partial.groupBy("a", "b", "sizes").agg(F.sum("shared").alias("shared"))
    return summed.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b")


def group_similar(
    docs: DataFrame,
    shingle: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    order_bits: int = 24,
) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every document.

    A document's set holds its distinct ``shingle``-word n-grams, with A-Z in
    lower case; a shorter text is one n-gram.  Two documents are linked when
    their sets' intersection is at least ``percent`` (50 to 100) hundredths of
    their union.  ``component_id`` is the smallest id that links reach, the
    document's own included.  Null, empty and blank texts have no n-grams and
    are linked with nothing.  Repeated rows each get a row; null ids stay null
    unless a linked document has an id.  Other columns are not returned.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be between 50 and 100")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    order = count_order(docs, shingle, "text", order_bits)
    shared_order = docs.sparkSession.sparkContext.broadcast(order)

    def describe(rows: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        order, roll, seen = shared_order.value, RollingHash(), set()
        for (texts,) in rows:
            sets: list[int | None] = []
            sizes, lengths, marks, grams, places = [], [], [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for block in text_blocks(texts):
                for hashes in shingle_hashes(block, roll, shingle):
                    own, _ = order.sort(hashes)
                    size = len(own)
                    sets.append(set_key(own) if size else None)
                    # One of a task's copies stands for all of them.
                    new = size and sets[-1] not in seen
                    first = np.arange(size - (percent * size + 99) // 100 + 1) if new else places[0]
                    if len(seen) > SEEN_SETS:
                        seen.clear()
                    seen.add(sets[-1])
                    sizes.append(size)
                    marks.append(parity_marks(own))
                    lengths.append(len(first))
                    grams.append(own[first])
                    places.append(first)
            ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            yield [
                pa.array(sets, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(marks, pa.list_(pa.int64())),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate(grams).view(np.int64))),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate(places))),
            ]

    def cut(rows: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        order, roll = shared_order.value, RollingHash()
        for (texts,) in rows:
            sets, sizes, segments = [], [], []
            for block in text_blocks(texts):
                for hashes in shingle_hashes(block, roll, shingle):
                    own, often = order.sort(hashes)
                    cuts = np.searchsorted(order.fragment(own, often), np.arange(1, FRAGMENTS))
                    sets.append(set_key(own))
                    sizes.append(len(own))
                    segments.append([s.view(np.int64) for s in np.split(own, cuts)])
            yield [pa.array(sets, pa.int64()), pa.array(sizes, pa.int64()), pa.array(segments, pa.list_(pa.list_(pa.int64())))]

    longs = T.ArrayType(T.LongType())
    described = T.StructType().add("set", "long").add("size", "long").add("marks", longs).add("grams", longs).add("places", longs)
    text_key = F.xxhash64("text")
    facts = stored(
        append_columns(docs.withColumn("text_key", text_key), "text", describe, described, keep_text=False), "sets"
    )

    heads = facts.select(F.inline(F.arrays_zip("grams", "places")), "set", "size").toDF("gram", "place", "set", "size")
    # Rows of a bucket lie side by side, so a block holds a bounded piece of a bucket of any size.
    ranged = heads.repartitionByRange("gram", "set").sortWithinPartitions("gram", "set")
    shared = ranged.mapInArrow(only_shared, heads.schema)
    block = F.floor(F.monotonically_increasing_id() / BLOCK_ROWS)
    placed = stored(shared.withColumn("block", block), "heads").groupBy("gram", "set").agg(
        *[F.min(c).alias(c) for c in ("place", "size", "block")]
    )
    spans = placed.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    blocks = placed.select("gram", "block").distinct().join(spans, "gram")
    buckets = stored(placed.join(blocks, ["gram", "block"]), "buckets")

    marks = facts.where("size > 0").groupBy("set").agg(F.first("size").alias("size"), F.first("marks").alias("marks"))
    marks = stored(marks.join(buckets, "set", "left_semi"), "marks")

    def linked(pairs: DataFrame) -> DataFrame:
        """Count the overlaps of ``pairs`` whose marks are near, from one text for each set that occurs in them."""
        marked = pairs.join(marks.select(F.col("set").alias("a"), F.struct("size", "marks").alias("x")), "a").join(
            marks.select(F.col("set").alias("b"), F.struct("size", "marks").alias("y")), "b"
        )
        pairs = stored(marked.where(near_marks("x", "y", MARK_BITS // 64, percent)).select("a", "b"), "pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        keys = facts.join(wanted, "set", "left_semi").groupBy("set").agg(F.min("text_key").alias("text_key"))
        keys = stored(keys.select("text_key"), "keys")
        texts = docs.select("text", text_key.alias("text_key")).join(keys, "text_key", "left_semi")
        once = texts.groupBy("text_key").agg(F.first("text").alias("text"))
        made = T.StructType().add("set", "long").add("size", "long").add("segments", T.ArrayType(longs))
        segments = append_columns(once, "text", cut, made, keep_text=False).select("set", "size", F.posexplode("segments"))
        segments = stored(segments.toDF("set", "size", "fragment", "grams"), "segments")
        return stored(similar_pairs(pairs, segments, percent), "links")

    links = linked(leader_pairs(buckets.withColumns({"root": F.col("set"), "others": F.lit(0)}), percent))
    roots = connected_components(links)
    # Groups that grew around different leaders meet the largest one's before all their sets are compared.
    links = links.union(linked(leader_pairs(with_groups(buckets, roots), percent)))
    roots = connected_components(links)
    links = links.union(linked(pairs_between_groups(buckets, roots, marks, percent)))
    roots = connected_components(links)

    groups = facts.where("size > 0").groupBy("set").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    rooted = groups.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.sum("n").alias("n")).where("n > 1")
    # Copies of one text can be a large part of the corpus: their lookups are spread over several keys.
    found = rooted.select("set", "root").join(least, "root").select(
        "set", "component_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    salted = facts.select("id", "set", "size", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int").alias("salt"))
    return salted.join(found, ["set", "salt"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
