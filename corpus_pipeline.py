"""Training corpus preparation: from raw documents to token ids, in five stages.

Each stage works on all that the one before it kept.  Stages may be run on
their own: ``stage(spark, docs, tables_dir)`` returns the documents it keeps.
Write a stage's result before the next stage begins, which deletes the working
tables of the stages before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.byte_bpe import encode_texts, ranks_file
from shelfwise.llm.components import discard_stored, keep_stored
from shelfwise.llm.decontaminate import mark_benchmark_passages
from shelfwise.llm.language import UNDETERMINED, identify_language, learn_languages
from shelfwise.llm.simhash import add_fingerprints, one_per_group
from shelfwise.llm.suffix_dedup import remove_repeated_strings
from shelfwise.plans.storage import table_location, write_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a determinable language: null texts and texts without a letter."""
    keep_stored()
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model)
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group linked by SimHash fingerprints."""
    discard_stored(spark)
    return one_per_group(add_fingerprints(docs, shingle=3), radius=2).select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut every 200-byte string that occurs more than once out of the texts; characters cut in half go with it."""
    discard_stored(spark)
    found = remove_repeated_strings(docs, whole_characters=True)
    cut = found.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    discard_stored(spark)
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return mark_benchmark_passages(docs, items).where(F.col("n_hit") == 0).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    discard_stored(spark)
    encoded = encode_texts(docs, ranks_file(), keep_text=False, check=True)
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", "exact")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = table_location(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
