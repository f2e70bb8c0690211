"""Words of whole texts as array columns, and how often chosen words occur in a corpus."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII characters that are neither digits nor letters; all other characters make words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_array(text: Column) -> Column:
    """Words of a text with A-Z in lower case; null and empty texts have none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN), "")


def word_count(text: Column) -> Column:
    """Size of `word_array`, without making lower case."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN), "")).cast("bigint")


def with_rarity(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """`word_hash` of the distinct words of `chosen` (column `word`) with `n`, their occurrences in `docs`.

    `chosen` must be small enough to broadcast: only its words leave the scan, as partial counts.
    """
    chosen = chosen.select(F.xxhash64("word").alias("word_hash")).distinct()
    words = docs.select(F.explode(word_array(F.col("text"))).alias("word")).select(F.xxhash64("word").alias("word_hash"))
    counts = words.join(F.broadcast(chosen), "word_hash").groupBy("word_hash").agg(F.count("*").alias("n"))
    return chosen.join(counts, "word_hash", "left").select("word_hash", F.coalesce("n", F.lit(0)).alias("n"))
