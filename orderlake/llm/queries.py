"""Corpus jobs over a folder with the tables `documents` and `benchmark`.

Each job takes (spark, folder), runs one operator over whole tables and reports one row per
document; digests stand for texts and long lists, so that results compare without them.
Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import bpe, decontaminate, language, licenses, lm_score, near_duplicates, pii, quality, repeats, toxicity

BYTE_BPE, BYTE_FALLBACK = "byte_bpe_50k.json", "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", *columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which ones."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontaminate.contamination(_documents(spark, folder), items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them."""
    path = tokenizer_file(BYTE_BPE)
    coded = bpe.decode(bpe.encode(_documents(spark, folder), path).drop("text"), path)
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual each document's word pairs are in the rest of the corpus."""
    return lm_score.score(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages; a third of the documents, chosen by id, is never learned from."""
    docs = _documents(spark, folder, "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.link(_documents(spark, folder), shingle=2)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    return repeats.cut_repeats(_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts per kind and all spans."""
    found = pii.find(_documents(spark, folder))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{kind}") for k, kind in enumerate(pii.KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(pii.joined_spans(F.col("base")), 256).alias("base_sha256"), pii.joined_spans(F.col("spans")).alias("spans")
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.scan(_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and token measures of each document, and whether it is kept."""
    return quality.judge(_documents(spark, folder, "lang"), tokenizer_file(BYTE_FALLBACK)).drop("text", "lang")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a quarter of them, chosen by id, is never learned from."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit(docs.where(~held_out).join(labels, "doc_id"))
    scored = toxicity.score(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
