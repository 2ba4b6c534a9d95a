"""One query per operator: applies it to the whole tables of a folder and condenses its output to checkable columns."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.byte_bpe import decode_ids, encode_texts, ranks_file
from shelfwise.llm.components import stored
from shelfwise.llm.decontaminate import mark_benchmark_passages
from shelfwise.llm.jaccard_join import group_similar
from shelfwise.llm.language import identify_language, learn_languages
from shelfwise.llm.quality import learn_quality, score_quality
from shelfwise.llm.resampling import resample
from shelfwise.llm.simhash import add_fingerprints, group_near_duplicates
from shelfwise.llm.suffix_dedup import remove_repeated_strings
from shelfwise.llm.suffix_tree_lm import score_texts
from shelfwise.llm.text import fold
from shelfwise.llm.topk import top_k
from shelfwise.llm.toxicity import grade_toxicity, learn_severity
from shelfwise.llm.vector_clusters import cluster_vectors
from shelfwise.llm.window_dedup import remove_repeated_windows


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity severity of every document, from 0 (none) to 3, and whether it counts as toxic."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic").where("toxic in (0, 1)")
    model = learn_severity(docs.join(labels, "doc_id"), "toxic", levels=3)
    found = grade_toxicity(docs, model)
    return found.select("doc_id", "severity", "grade", (F.col("severity") >= 0.5).alias("toxic"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out from training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(True))
    labels = table(spark, tables_dir, "labels").select("doc_id", "quality").where("quality in (0, 1)")
    found = score_quality(docs, learn_quality(docs.where(~held_out).join(labels, "doc_id")))
    return found.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document, over 3-word shingles and links of at most 2 bits."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = stored(add_fingerprints(docs, shingle=3).select("doc_id", "fingerprint"), "fingerprints")
    groups = group_near_duplicates(marked, radius=2)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document lie in 200-byte strings that occur more than once, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = encode_texts(docs, ranks_file(), keep_text=False).select(
        "doc_id", "n_tokens", "token_ids", F.sha2("token_ids", 256).alias("ids_sha256")
    )
    return decode_ids(ids, ranks_file()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and of how many and which items."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = mark_benchmark_passages(docs, table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from training."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(True))
    model = learn_languages(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_windows_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in 20-word windows seen earlier, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_windows(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a suffix tree and a word baseline; a seventh is held out from training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(True))
    found = score_texts(docs, docs.where(~held_out))
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors of highest integer inner product for every twentieth vector id."""
    return top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document, over links between sets of 3-word shingles that are at least 90% alike."""
    return group_similar(table(spark, tables_dir, "documents"), shingle=3, percent=90)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the tenth of the longer documents whose words are most like the benchmark's."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    drawn = resample(docs, table(spark, tables_dir, "benchmark"), percent=10, longest_run=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every 64-component vector, its squared distance, and each cluster's inertia and centroid digest."""
    found = cluster_vectors(table(spark, tables_dir, "embeddings"), length=64, clusters=8, rounds=10)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    facts = [F.struct(F.lit(i).alias("inertia"), F.lit(d).alias("digest")) for i, d in zip(found.inertia, digests)]
    own = F.array(*facts)[F.col("cluster")] if facts else F.lit(None).cast("struct<inertia: long, digest: string>")
    return found.assigned.select(
        *("vec_id", "cluster", "distance"),
        own["inertia"].cast("long").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("long").alias("inertia"),
        own["digest"].alias("centroid_sha256"),
    )
