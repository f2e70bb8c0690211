"""From crawled documents to training tokens, in five stages.

Each stage is a function of (spark, docs, folder) and works on what its predecessor kept. All but
the last return the columns of `docs`. `run` stores the result of each stage and reads it again,
so that a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import bpe, decontaminate, near_duplicates, pii, quality
from orderlake.llm.queries import BYTE_BPE, BYTE_FALLBACK, tokenizer_file
from orderlake.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rest = [name for name in docs.columns if name != "text"]
    language = [name for name in ("lang",) if name in docs.columns]
    packed = docs.select("text", *language, F.struct(*(F.col(f"`{name}`") for name in rest)).alias("document"))
    kept = quality.judge(packed, tokenizer_file(BYTE_FALLBACK)).where("kept")
    return kept.select(*(F.col("text") if name == "text" else F.col("document").getField(name).alias(name) for name in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group that shares four fifths of its five-word shingles."""
    repeated = near_duplicates.link(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is copied from benchmark items."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontaminate.contamination(docs, items).where("contaminated").select("doc_id", "text_hash").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.text_hash"))
    return docs.alias("d").join(found.alias("c"), same, "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return pii.redact(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode(docs, tokenizer_file(BYTE_BPE))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
