"""Decontamination, tokens, language, quality, toxicity and language-model operators on small rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shelfwise.llm import suffix_tree_lm
from shelfwise.llm import topk
from shelfwise.llm.byte_bpe import SPLIT_PATTERN, PerfectHash, decode_ids, encode_texts, ranks_file, read_ranks
from shelfwise.llm.decontaminate import mark_benchmark_passages
from shelfwise.llm.language import identify_language, learn_languages
from shelfwise.llm.quality import learn_quality, score_quality
from shelfwise.llm.suffix_tree_lm import score_texts
from shelfwise.llm.topk import top_k
from shelfwise.llm.toxicity import grade_toxicity, learn_severity

from tests.llm.rows import documents, odd_documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_benchmark_passages_match_brute_force(spark):
    rows = odd_documents()
    passage = rows[5][1]
    items = [(1, passage), (2, passage[40:130].upper()), (3, "w1 W2"), (10, "one"), (4, None), (5, "!?"), (3, "w1 W2"), (None, "é é")]

    def own_words(text):
        return [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in
                WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]

    windows = {}
    for item, text in items:
        own = own_words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(item)
    expected = Counter()
    for row in rows:
        own, hit, found = own_words(row[1]), set(), set()
        for i in range(len(own)):
            for n in range(1, 11):
                if tuple(own[i : i + n]) in windows and i + n <= len(own):
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(own[i : i + n])]
        expected[row[0], len(own), len(hit), tuple(sorted(str(f) for f in found if f is not None))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, rows)
    found = mark_benchmark_passages(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == expected
    assert mark_benchmark_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert mark_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_tokens_equal_the_public_library_and_decode_exactly(spark):
    tokens = read_ranks(ranks_file())
    assert (PerfectHash(tokens).candidates(tokens) == np.arange(len(tokens))).all()
    public = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rng = random.Random(2)
    bits = ["a", " ", "\n", "\x1c", "\x85", " ", "'s", "'ll", "é", "日本", "🙂", "5", "²", "the ", "!!", "\r\n", "aaaa", "<|endoftext|>"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(40))) for _ in range(150)]
    rows = odd_documents() + [(1000 + i, t, None, None, None, None) for i, t in enumerate(texts)]
    found = decode_ids(encode_texts(documents(spark, rows), ranks_file()), ranks_file()).collect()
    assert len(found) == len(rows)
    for r in found:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == public.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode() and r.n_tokens == len(r.token_ids) // 4


def test_language_is_learnt_and_blank_texts_are_undetermined(spark):
    rng = random.Random(3)
    syllables = {"aa": ["th", "wh", "ing"], "ab": ["th", "wh", "ung"], "ba": ["ción", "que", "os"], "bb": ["ção", "que", "os"]}
    rows = [
        (i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20)), lang, None, None, None)
        for i, lang in enumerate(list(syllables) * 40)
    ]
    docs = documents(spark, rows)
    model = learn_languages(docs.where("doc_id % 3 != 1"))
    found = identify_language(documents(spark, rows + odd_documents()), model).collect()
    held = [r for r in found if r.lang in syllables and r.doc_id % 3 == 1]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.95
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) and 0 <= r.score <= 1 for r in found)
    assert learn_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in identify_language(docs, None).collect()} == {"und"}


def test_quality_and_toxicity_on_held_out_rows(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        text = words(rng, 30, 5000)
        bad, toxic = i % 4 == 0, i % 5 == 0
        text = text.upper().replace(" ", "!! ") if bad else text
        rows.append((i, f"{text} {'vilest' + rng.choice('abc') if toxic else ''}", None, None, int(not bad), str(int(toxic))))
    docs = documents(spark, rows)
    train = docs.where("doc_id % 3 != 0").withColumn("toxic", F.col("ROW").cast("int"))
    quality = score_quality(docs, learn_quality(train, "document")).collect()
    assert np.mean([(r.score >= 0.3) == bool(r.document) for r in quality if r.doc_id % 3 == 0]) > 0.95
    toxicity = grade_toxicity(docs, learn_severity(train, "toxic")).collect()
    assert np.mean([(r.severity >= 0.5) == (r.ROW == "1") for r in toxicity if r.doc_id % 3 == 0]) > 0.95
    odd = documents(spark, odd_documents())
    assert all(r.score == 0 for r in score_quality(odd, None).collect() if not (r.text or "").strip())
    assert all(r.severity == 0 for r in grade_toxicity(odd, learn_severity(train.limit(0), "toxic")).collect())


def test_language_model_baseline_and_probabilities(spark):
    rows = odd_documents()
    docs = documents(spark, rows)
    training = [r for r in rows if r[0] is not None and r[0] % 2 == 0]

    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]

    counts = Counter(t for r in training for t in tokens(r[1]))
    total = sum(counts.values())
    found = score_texts(docs, documents(spark, training)).collect()
    assert len(found) == len(rows)
    for r in found:
        own = tokens(r.text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert all(r.n_known == 0 and r.score < 0 for r in score_texts(docs, docs.limit(0)).collect())
    assert score_texts(docs.limit(0), docs).count() == 0


def test_scores_do_not_depend_on_which_words_count_as_common(spark, monkeypatch):
    docs = documents(spark, odd_documents())
    training = docs.where("doc_id % 2 = 0")

    def scores():
        rows = score_texts(docs, training).select("doc_id", "text", "n_known", "base_score", "score").collect()
        return sorted(tuple(r)[2:] for r in rows)

    expected = scores()
    for words, pairs in ((0, 1 << 21), (100, 3), (1 << 18, 0)):
        monkeypatch.setattr(suffix_tree_lm, "COMMON_WORDS", words)
        monkeypatch.setattr(suffix_tree_lm, "COMMON_PAIRS", pairs)
        assert np.allclose(scores(), expected)


def test_words_are_predicted_from_the_word_before(spark):
    """Pairs, states and scores against a plain count over made-up sentences."""
    rng = np.random.default_rng(3)
    follows = {"red": ["fox", "sun"], "fox": ["ran", "hid"], "sun": ["set"], "ran": ["red"], "hid": ["red"], "set": ["red"]}

    def sentence(n):
        words = ["red"]
        while len(words) < n:
            words.append(str(rng.choice(follows[words[-1]])))
        return words

    texts = [sentence(int(n)) for n in rng.integers(5, 40, 60)]
    training = documents(spark, [(i, " ".join(t), None, None, None, None) for i, t in enumerate(texts)])
    words = Counter(w for t in texts for w in [*t, None])
    pairs = Counter(p for t in texts for p in zip([None, *t], t))
    total = sum(words.values())
    counts = suffix_tree_lm.count_corpus(training).where(F.col("kind") == suffix_tree_lm.WORD).select("key", "n")
    expected = sorted(n for n in pairs.values() if n >= suffix_tree_lm.LEAST_PAIR)
    named = []
    for most in (0, 4, 100):
        common = spark.sparkContext.broadcast(suffix_tree_lm.Counts.most_frequent(counts, most))
        found = suffix_tree_lm.count_pairs(training, common).collect()
        assert sorted(r.n for r in found) == expected
        named.append(sorted(map(tuple, found)))
    assert named[0] == named[1] == named[2]

    ordered = sentence(30)
    mixed = [str(w) for w in rng.permutation(ordered)]
    docs = documents(spark, [(i, " ".join(t), None, None, None, None) for i, t in enumerate((ordered, mixed))])
    scores = {r.doc_id: r for r in score_texts(docs, training).collect()}
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[0].score > scores[1].score + 10

    chance = 0.0
    for i, (a, b) in enumerate(zip([None, *ordered], ordered)):
        kinds = sum(before == a for before, _ in pairs)
        told = sum(n for (before, _), n in pairs.items() if before == a) - kinds
        share = (pairs[a, b] - 1) / words[a] + (1 - told / words[a]) * words[b] / total
        stop = (len(texts) if i == len(ordered) - 1 else total - 2 * len(texts)) / (total - len(texts))
        chance += math.log10(share * stop)
    assert scores[0].score == pytest.approx(chance, abs=0.5)


def test_scores_are_finite_when_most_training_texts_are_null(spark):
    rows = [(i, "one two three" if i < 3 else None, None, None, None, None) for i in range(30)]
    docs = documents(spark, rows)
    assert all(math.isfinite(r.score) and r.score < 0 for r in score_texts(docs, docs).collect())


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(90)]
    vectors += [(90, None), (91, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (92, [math.nan] * 6), (93, [math.inf] * 6), (None, [1.0] * 6), (94, []), (95, [1.0, 2.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors[:90]}
    for k in (5, 200):
        expected = []
        for q in range(0, 90, 10):
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
        found = top_k(frame, F.col("vec_id") % 10 == 0, k)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_k(frame.limit(0), F.col("vec_id") % 10 == 0, 3).count() == 0


def test_a_repeated_query_row_keeps_all_its_neighbours(spark):
    rng = np.random.default_rng(7)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(60)]
    schema = "vec_id long, embedding array<double>"
    single = top_k(spark.createDataFrame(vectors, schema), F.col("vec_id") == 20, 10).collect()
    repeated = spark.createDataFrame([*vectors, vectors[20], (20, [])], schema)
    found = top_k(repeated, F.col("vec_id") == 20, 10).collect()
    assert len({r.vec_id for r in found}) == 10 and sorted(found) == sorted(single)


def test_search_spreads_over_tasks_and_breaks_ties_by_id(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 50)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rng = np.random.default_rng(8)
        whole = rng.integers(-3, 4, (600, 24))
        whole[100:400:3] = whole[100]
        whole[7, 0] = 1 << 40
        frame = spark.createDataFrame([(i, [x / 64 for x in v]) for i, v in enumerate(whole.tolist())], "vec_id long, embedding array<double>")
        found = top_k(frame, F.col("vec_id") % 20 == 0, 10)
        assert found.select("query_id").distinct().count() == 30
        scores = whole @ whole.T
        expected = []
        for q in range(0, 600, 20):
            best = [i for i in np.lexsort((np.arange(600), -scores[q])) if i != q][:10]
            expected += [(q, n + 1, int(i), int(scores[q, i])) for n, i in enumerate(best)]
        assert sorted(map(tuple, found.collect())) == expected
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "REPARTITION_BY_NUM" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_few_terms_are_essential_where_they_decide():
    rng = np.random.default_rng(9)
    vectors = rng.integers(-9, 10, (500, 32)).astype(np.float64)
    vectors[:, :4] *= 50
    query = np.concatenate([np.full(4, 60.0), np.ones(28)])
    rows, score = topk.Shard.of(vectors).max_score(query, 5, np.array([3]))
    exact = vectors @ query
    exact[3] = -np.inf
    assert set(np.argsort(-exact)[:5]) <= set(rows) and (score == exact[rows]).all()
    assert len(rows) < 50
