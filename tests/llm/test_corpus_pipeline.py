"""Stages of the corpus preparation on small rows; all texts are made up for the tests."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline as stages

from tests.llm.rows import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture
def tables(spark, tmp_path):
    """A folder with a benchmark of one item."""
    item = words(random.Random(9), 15)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), item


def test_texts_stay_when_no_row_names_its_language(spark):
    docs = documents(spark, ["One text", "", None, "12 !?", "日本", "é"], lang=None)
    kept = stages.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 4, 5]


def test_one_of_several_copies_stays(spark):
    rng = random.Random(3)
    base = words(rng, 200)
    docs = documents(spark, [words(rng, 200), base, base.upper(), base, words(rng, 200)])
    kept = stages.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 4]


def test_cuts_leave_whole_characters_only(spark):
    # The passage starts and ends inside characters that share their first or last bytes.
    passage = "x" * 250
    texts = [
        f"漢字 あ{passage}や 終", f"other ぃ{passage}ゅ end",
        f"� stays � {passage}!", "untouched �", None,
    ]
    kept = stages.cut_repeated_strings(spark, documents(spark, texts), "").orderBy("doc_id").collect()
    for row, text in zip(kept, texts):
        if text is None:
            assert row.text is None
            continue
        head, _, tail = text.partition(passage)
        # A neighbour of the passage may go with it, but nothing new appears.
        assert row.text in {a + b for a in (head, head[:-1]) for b in (tail, tail[1:])}
        assert row.n_chars == len(row.text)
    assert kept[2].text.count("�") == 2 and kept[3].text == texts[3]


def test_benchmark_leaks_go(spark, tables):
    folder, item = tables
    docs = documents(spark, ["clean text", f"before {item} after", None, ""])
    kept = stages.drop_benchmark_leaks(spark, docs, folder)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_tokens_decode_to_the_text(spark):
    found = stages.encode_tokens(spark, documents(spark, ["a b", None, "", "日本 �"]), "").collect()
    assert all(r.exact for r in found)
    assert [r.n_tokens > 0 for r in sorted(found)] == [True, False, False, True]
    assert all(len(r.token_ids) == 4 * r.n_tokens for r in found)


def test_all_stages_in_a_row(spark, tables):
    folder, item = tables
    rng = random.Random(4)
    clean = [words(rng, 80) for _ in range(6)]
    texts = [*clean, clean[0], f"{words(rng, 40)} {item}", "123", None]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    found = stages.run(spark, folder)
    assert sorted(r.doc_id for r in found.collect()) == list(range(6))
    assert found.where("not exact").count() == 0
    assert len(pq.ParquetDataset(f"{folder}/documents.parquet").read()) == len(texts)
