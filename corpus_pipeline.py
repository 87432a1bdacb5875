"""From raw documents to packed training sequences.

Each stage works on all that the one before kept, which is written as Parquet
and read again, so a failed stage starts from its predecessor's table.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framekit.llm.credentials import character_pairs, known_credentials, learn_formats, mask_secrets
from framekit.llm.hypervectors import UNKNOWN, language_of, learn_languages
from framekit.llm.jaccard_join import jaccard_components
from framekit.llm.packing import pack_documents
from framekit.llm.queries import MOST_TOKENS, tokenizer_file
from framekit.llm.shared import read_table, shared_folder
from framekit.llm.templates import find_leaks


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, and give the others the one their text is in.

    A text that is null or has no letter has none. Where no labelled text shows
    what a language looks like, labels stay.
    """
    prototypes = learn_languages(docs)
    found = docs.withColumn("__found", language_of(F.col("text"), prototypes)["lang"])
    if not prototypes:
        return found.withColumn("lang", F.coalesce("lang", "__found")).select(docs.columns)
    return found.where(F.col("__found") != UNKNOWN).withColumn("lang", F.col("__found")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    copies = jaccard_components(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets inside texts; the documents stay."""
    masked = mask_secrets(F.col("text"), learn_formats(known_credentials(docs), character_pairs(docs)))
    changed = docs.withColumn("text", masked)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs, tokenizer_file(), MOST_TOKENS)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", keep_one_copy),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents under ``sf_dir``; returns the last one's table."""
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
