"""License scan: which license notices a text carries, and where.

A positional index of rare words. Each notice is looked up by its rarest words in the corpus (the
highest inverse document frequency). Hits that agree on where the notice would begin are one
candidate; its key phrase must stand there word by word, and enough of the other words too.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.phrases import with_rarity, word_array, word_count


class Notice(NamedTuple):
    """A license label, its notice, and the key phrase inside it that may not differ."""

    label: str
    text: str
    key: str


#: Short phrases that name a license; every word must stand there.
PHRASES = [
    Notice("mit", phrase := "under the mit license", phrase),
    Notice("apache-2", phrase := "apache license version 2", phrase),
    Notice("cc-by-nc", phrase := "cc by nc", phrase),
]
#: Opening sentences of public license notices.
NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    Notice("gpl", "this work is licensed under the gnu general public license", "gnu general public license"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    Notice("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license"),
    Notice("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0", "eclipse public license"),
    Notice("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", "waived all copyright and related or neighboring rights"),
    Notice("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version 2"),
    Notice("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software released"),
]
#: The least share of a notice's words that must agree.
COVERAGE = 0.6


def _index(docs: DataFrame, notices: list[Notice]) -> DataFrame:
    """Postings: `word_hash` of the rarest word of each notice's key phrase, with its place in the notice.

    Wherever a notice counts, its key phrase stands in full, so this word finds every place."""
    rows = [(i, n.label, n.text.split(), n.key.split(), f" {n.text} ".split(f" {n.key} ")[0].split()) for i, n in enumerate(notices)]
    table = docs.sparkSession.createDataFrame(
        [(i, label, words, key, len(before)) for i, label, words, key, before in rows],
        "notice int, label string, words array<string>, key array<string>, key_place int",
    )
    keys = table.select("*", F.posexplode("key").alias("in_key", "word"))
    placed = keys.withColumns({"place": F.col("key_place") + F.col("in_key"), "word_hash": F.xxhash64("word")})
    rarest = F.row_number().over(Window.partitionBy("notice").orderBy("n", "place"))
    rarity = with_rarity(docs, placed)
    return placed.join(F.broadcast(rarity), "word_hash").withColumn("rank", rarest).where(F.col("rank") == 1).select(
        "notice", "label", "words", "key", "key_place", "place", "word_hash"
    )


def find_notices(docs: DataFrame, notices: list[Notice]) -> DataFrame:
    """Places of the notices in the whole texts of `docs` (doc_id, text).

    Returns doc_id, text_hash, notice (its number in the list), label, start (first word, from 0)
    and coverage (share of the notice's words that stand at their place). Repeated rows are one.
    """
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_array(F.col("text")).alias("doc_words"))
    words = whole.select("*", F.posexplode("doc_words").alias("at", "word")).withColumn("word_hash", F.xxhash64("word"))
    start = F.col("at") - F.col("place")
    key_start = start + F.col("key_place")
    has_key = (key_start >= 0) & (F.slice("doc_words", F.greatest(key_start, F.lit(0)) + 1, F.size("key")) == F.col("key"))
    hits = words.join(F.broadcast(_index(docs, notices)), "word_hash").where(has_key).select(
        "doc_id", "text_hash", "notice", "label", "words", start.alias("start"),
        F.slice("doc_words", F.greatest(start, F.lit(0)) + 1, F.size("words") + F.least(start, F.lit(0))).alias("found"),
    )
    places = hits.groupBy("doc_id", "text_hash", "notice", "label", "start").agg(F.first(F.struct("words", "found")).alias("text"))
    shifted = F.concat(F.array_repeat(F.lit(None).cast("string"), F.greatest(-F.col("start"), F.lit(0))), F.col("text.found"))
    equal = F.size(F.filter(F.zip_with("text.words", shifted, lambda a, b: F.coalesce(a == b, F.lit(False))), lambda same: same))
    return places.select("doc_id", "text_hash", "notice", "label", "start", (equal / F.size("text.words")).alias("coverage"))


def scan(docs: DataFrame, phrases: list[Notice] = PHRASES, notices: list[Notice] = NOTICES) -> DataFrame:
    """License labels of every whole text.

    Args:
        docs: `doc_id` and `text`. A null or empty text has no words and no labels. Repeated rows
            stay, each with the same result.
        phrases: named in full wherever they stand.
        notices: found if the key phrase and COVERAGE of the words are in place.

    Returns:
        doc_id, n_words, n_base (places of all phrases), first_word and last_word (their least and
        greatest start, else null), base_labels and labels (of phrases; of both; sorted and
        comma-joined) and score (the best coverage, 0 without a label).
    """
    found = find_notices(docs, phrases + notices).where(F.col("coverage") >= COVERAGE)
    base = F.col("notice") < len(phrases)
    joined = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    per_text = found.groupBy("doc_id", "text_hash").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("bigint").alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    every = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("n_words"))
    return every.alias("d").join(per_text.alias("p"), F.expr("d.doc_id <=> p.doc_id and d.text_hash = p.text_hash"), "left").select(
        "d.doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
