"""Drawing the documents that look most like a target corpus: importance resampling over hashed word runs.

A pre-tokeniser that only splits (nothing is trained) gives each text's words
with their offsets.  Every run of consecutive words is one feature, hashed into
a bucket.  A bucket's gain compares its share of the target with its share of
the documents; a document's weight is the mean gain of its features.  Documents
are drawn without replacement with chances by weight: each weight gets a random
amount that depends on the document's id alone, and the highest sums win.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from shelfwise.functions.ids import sequential_ids
from shelfwise.llm.components import stored
from shelfwise.llm.simhash import LOWER
from shelfwise.llm.text import append_columns

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def add_features(
    docs: DataFrame, longest_run: int = 2, buckets: int = 10_000, text_col: str = "text"
) -> DataFrame:
    """``docs`` without their texts, with ``n_words``, ``n_features`` and ``features``, the features' packed buckets.

    Words are runs of digits, letters and other characters beyond ASCII, with
    A-Z in lower case.  Features are all runs of 1 to ``longest_run`` words,
    joined by one space, repeats included.  Null, empty and wordless texts have
    none.  Repeated rows give repeated results.
    """

    def split_texts(rows: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        words = Split(Regex(WORD), "removed", invert=True)
        for (texts,) in rows:
            n_words, packed = [], []
            for text in texts:
                raw = (text.as_py() or "").encode().translate(LOWER)
                cut = PreTokenizedString(raw.decode())
                words.pre_tokenize(cut)
                spans = [span for _, span, _ in cut.get_splits("original", "byte")]
                n_words.append(len(spans))
                ids = [crc32(raw[a:b]) % buckets for a, b in spans]
                for n in range(2, longest_run + 1):
                    runs = (spans[i : i + n] for i in range(len(spans) - n + 1))
                    ids += [crc32(b" ".join([raw[a:b] for a, b in run])) % buckets for run in runs]
                packed.append(np.array(ids, "<u4").tobytes())
            yield [
                pa.array(n_words, pa.int64()), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary())
            ]

    made = T.StructType().add("n_words", "long").add("n_features", "long").add("features", "binary")
    return append_columns(docs, text_col, split_texts, made, keep_text=False)


def bucket_counts(featured: DataFrame) -> DataFrame:
    """``bucket`` and ``n``: how often each bucket occurs in all ``features``; a task sends one row for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.column(0):
                own = np.bincount(np.frombuffer(row.as_py(), "<u4"), minlength=len(total))
                own[: len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen].astype(np.int64)})

    return featured.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(featured: DataFrame, target: DataFrame, buckets: int = 10_000) -> list[int]:
    """A thousand times the log ratio of each bucket's smoothed share in ``target`` and in ``featured``, rounded down."""
    own = bucket_counts(featured).withColumnRenamed("n", "s")
    wanted = bucket_counts(target).withColumnRenamed("n", "t")
    every = featured.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
    both = every.join(own, "bucket", "left").join(wanted, "bucket", "left").fillna(0).cache()
    total = both.agg(F.sum("s"), F.sum("t")).first()
    gain = F.expr(
        f"floor(1000 * ln((t + 1D) * ({total[0]}D + {buckets}D) / ((s + 1D) * ({total[1]}D + {buckets}D))))"
    )
    gains = [row[0] for row in both.orderBy("bucket").select(gain).collect()]
    both.unpersist()
    return gains


def add_weights(featured: DataFrame, gains: list[int]) -> DataFrame:
    """``featured`` with ``weight``, the mean gain of a document's features rounded down, in place of ``features``."""
    table = np.array(gains, np.int64)

    def weigh(rows: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        for (features,) in rows:
            own = (np.frombuffer(f.as_py(), "<u4") for f in features)
            yield [pa.array([int(table[f].sum()) // max(1, len(f)) for f in own], pa.int64())]

    return append_columns(featured, "features", weigh, T.StructType().add("weight", "long"), keep_text=False)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest_run: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` without their texts, with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with ``least_words`` or more, the ``percent`` hundredths
    (rounded down) of highest score are drawn; ``rank`` counts them from 1 and
    is null for all others.  Equal scores go by the smaller id, repeated ids by
    their stored order; rows without an id share one random amount and come
    first among equals.  Documents without words have weight 0.  An empty
    ``target`` or an empty ``docs`` is allowed.  Columns of ``docs`` with a new
    column's name are replaced.
    """
    featured = stored(add_features(docs, longest_run, buckets, text_col), "features")
    gains = bucket_gains(featured, add_features(target.select(text_col), longest_run, buckets, text_col), buckets)
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = F.conv(F.substring(chance, 1, 8), 16, 10).cast("double")
    luck = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = add_weights(featured, gains).withColumn("score", F.col("weight") + luck)
    scored = stored(scored.withColumn("row_place", F.monotonically_increasing_id()), "scores")
    enough = scored.where(F.col("n_words") >= least_words)
    drawn = enough.count() * percent // 100
    ranked = sequential_ids(enough, [F.desc("score"), F.col(id_col), F.col("row_place")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("row_place")
