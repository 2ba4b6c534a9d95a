"""Finding benchmark passages in documents by winnowing, with DataFrame functions only.

A document's fingerprints are the smallest hash among every ``WINDOW`` word
grams in a row, so a passage of ``SPAN`` words leaves the same fingerprint
wherever it stands.  Documents that share a fingerprint with an item are then
compared word by word, which extends each hit to the whole shared passage.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 10
GRAM = 5
WINDOW = SPAN - GRAM + 1
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """ASCII letters and digits and all other characters beyond ASCII make words; A-Z in lower case."""
    ascii_only = F.length(text) == F.octet_length(text)
    letter_by_letter = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lower = F.when(ascii_only, F.lower(text)).otherwise(letter_by_letter)
    return F.regexp_extract_all(F.coalesce(lower, F.lit("")), F.lit(f"({WORD})"), F.lit(1))


def _sliding(values: Column, width: int, make) -> Column:
    """``make`` of every ``width`` values in a row; none if there are fewer."""
    last = F.size(values) - width + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: make(F.slice(values, i, width)))


def _with(value: Column, make) -> Column:
    """``make(value)``, with ``value`` computed once however often the result refers to it."""
    return F.transform(F.array(value), make)[0]


def fingerprints(words: Column) -> Column:
    """The distinct smallest gram hashes of a word list."""
    grams = _with(words, lambda w: _sliding(w, GRAM, F.xxhash64))
    return F.array_distinct(_with(grams, lambda g: _sliding(g, WINDOW, F.array_min)))


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each item's windows: every ``SPAN`` words in a row, or all its words if there are fewer."""
    words = items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    whole = F.when(F.size("words") > 0, F.array("words")).otherwise(F.array().cast("array<array<string>>"))
    spans = _with(F.col("words"), lambda words: _sliding(words, SPAN, lambda w: w))
    cut = F.when(F.size("words") >= SPAN, spans).otherwise(whole)
    return words.select("item", F.explode(cut).alias("window")).distinct()


def mark_benchmark_passages(
    docs: DataFrame, items: DataFrame, text_col: str = "text", id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``items``: its words, those in benchmark passages, and whose they are.

    A word is hit if it lies in any occurrence of an item's window.  ``items``
    has the ids, as sorted strings, of the items with such a window; a null id
    is left out.  Null and wordless texts and items match nothing.  Rows of one
    text get one result; existing columns of these names are replaced.
    """
    windows = item_windows(items, id_col, item_text_col)
    long_windows = windows.where(F.size("window") == SPAN)
    short_windows = windows.where(F.size("window") < SPAN)
    document = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(document.alias("document"), words_of(F.col(text_col)).alias("words"))

    traces = long_windows.select(F.explode(fingerprints(F.col("window"))).alias("trace")).distinct()
    shared = texts.select("document", F.explode(fingerprints(F.col("words"))).alias("trace"))
    openings = short_windows.select(F.col("window")[0].alias("opening")).distinct()
    opened = texts.select("document", F.explode("words").alias("opening"))
    suspects = (
        shared.join(traces, "trace", "left_semi").select("document")
        .union(opened.join(openings, "opening", "left_semi").select("document"))
        .distinct()
    )

    places = (
        docs.select(document.alias("document"), F.col(text_col).alias("text"))
        .join(suspects, "document", "left_semi")
        .dropDuplicates(["document"])
        .select("document", words_of(F.col("text")).alias("words"))
        .select("document", "words", F.posexplode("words").alias("start", "opening"))
        .select("document", "start", "opening", F.slice("words", F.col("start") + 1, SPAN).alias("ahead"))
    )
    long_hits = places.join(long_windows, F.col("ahead") == F.col("window"))
    short_hits = places.join(
        short_windows.withColumn("first", F.col("window")[0]),
        (F.col("opening") == F.col("first")) & (F.slice("ahead", 1, F.size("window")) == F.col("window")),
    )
    hits = long_hits.select("document", "start", "window", "item").union(
        short_hits.select("document", "start", "window", "item")
    )
    spans = hits.groupBy("document", "start").agg(
        F.max(F.col("start") + F.size("window")).alias("end"), F.collect_set("item").alias("items")
    )
    reach = F.aggregate(
        F.array_sort(F.collect_list(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("to")),
        lambda seen, s: F.struct(
            (seen["hit"] + F.greatest(s["end"] - F.greatest(s["start"], seen["to"]), F.lit(0))).alias("hit"),
            F.greatest(seen["to"], s["end"]).alias("to"),
        ),
    )
    facts = spans.groupBy("document").agg(
        reach["hit"].alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )
    made = {"n_words", "n_hit", "items"}
    kept = [c for c in docs.columns if c.lower() not in made]
    rows = docs.select(
        document.alias("document"),
        F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)]).alias("row"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_ANY_CASE)), F.lit(0)).cast("long").alias("n_words"),
    )
    return rows.join(facts, "document", "left").select(
        *[F.col("row").getField(f"c{i}").alias(c) for i, c in enumerate(kept)],
        "n_words",
        F.coalesce(F.col("n_hit").cast("long"), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
