"""Benchmark decontamination: document words inside passages copied from benchmark items.

A set join with prefix filtering. A passage is a window of `window` consecutive item words (a
shorter item is one window). All its words must occur in a document that contains it, so one
word is enough to look a window up: its rarest in the corpus. Position and length bounds and the
window's outer words drop most candidates; the rest are compared word by word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.phrases import word_array, word_count, with_rarity

WINDOW = 13
#: Benchmark text looked up in one pass over the documents; more text takes more passes.
PASS_BYTES = 32 << 20


def _windows(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The distinct windows of each item, with their rarest word and its place in the window."""
    items = items.select("item_id", word_array(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = items.withColumn("size", F.least(F.lit(window), F.size("words")))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1))
    windows = items.withColumn("start", starts).select("item_id", "size", F.slice("words", F.col("start"), F.col("size")).alias("window")).distinct()
    rarity = with_rarity(docs, items.select(F.explode("words").alias("word")))
    placed = windows.select("*", F.posexplode("window").alias("place", "word")).withColumn(
        "word_hash", F.xxhash64("word")
    ).join(F.broadcast(rarity), "word_hash")
    return placed.groupBy("item_id", "size", "window").agg(F.min(F.struct("n", "place", "word_hash")).alias("rarest")).select(
        "item_id", "size", "window", "rarest.place", "rarest.word_hash"
    )


def copied_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where documents contain item windows: doc_id, text_hash, item_id, first and last word (from 0).

    Spans of one item may overlap. A null text has no words, and an item without words no window.
    Repeated rows give repeated spans.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = math.ceil(size / PASS_BYTES) or 1
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        spans = _spans(docs, _windows(docs, part, window))
        found = spans if found is None else found.unionByName(spans)
    return found


def _spans(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Join document words to the windows they are rarest in, and compare the whole window.

    The condition holds no lambda: so it runs in the same generated code as the explode, and a
    document's word array is never copied for each of its words.
    """
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_array(F.col("text")).alias("doc_words"))
    words = whole.select("*", F.posexplode("doc_words").alias("at", "word")).withColumn("word_hash", F.xxhash64("word"))
    first, last = F.col("at") - F.col("place"), F.col("at") - F.col("place") + F.col("size") - 1
    copied = (
        (first >= 0)
        & (last < F.size("doc_words"))
        & (F.get("doc_words", first) == F.get("window", F.lit(0)))
        & (F.get("doc_words", last) == F.get("window", F.col("size") - 1))
        & (F.slice("doc_words", F.greatest(first, F.lit(0)) + 1, F.col("size")) == F.col("window"))
    )
    return words.join(F.broadcast(windows), "word_hash").where(copied).select(
        "doc_id", "text_hash", "item_id", first.alias("first"), last.alias("last")
    )


def _covered(spans: Column) -> Column:
    """Words in the union of sorted (first, last) spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).alias("end"))
    grow = lambda done, span: F.struct(
        (done["n"] + F.greatest(F.lit(0), span["last"] - F.greatest(span["first"] - 1, done["end"]))).cast("bigint").alias("n"),
        F.greatest(done["end"], span["last"]).alias("end"),
    )
    return F.aggregate(F.array_sort(spans), start, grow, lambda done: done["n"])


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document is copied from benchmark items.

    Args:
        docs: `doc_id` and `text`. Repeated rows stay, each judged alike; a null text has no words.
        items: `item_id` and `text` of the benchmark.

    Returns:
        doc_id, text_hash, n_words, n_hit (words inside any copied window), items (ids of the items
        with copied windows, as strings in order) and contaminated (a hit, and at least a
        twentieth of the words). No documents give no rows; no items hit nothing.
    """
    hits = copied_passages(docs, items, window).groupBy("doc_id", "text_hash").agg(
        _covered(F.collect_set(F.struct("first", "last"))).alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    every = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("n_words"))
    joined = every.alias("d").join(
        hits.alias("h"), F.expr("d.doc_id <=> h.doc_id and d.text_hash = h.text_hash"), "left"
    )
    n_hit = F.coalesce("h.n_hit", F.lit(0)).cast("bigint")
    return joined.select(
        "d.doc_id", "d.text_hash", "d.n_words", n_hit.alias("n_hit"),
        F.coalesce("h.items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("d.n_words"))).alias("contaminated"),
    )
