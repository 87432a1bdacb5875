"""The operators applied to whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framekit.llm.alignment import align_tokenizers
from framekit.llm.credentials import character_pairs, known_credentials, learn_formats, secret_scan
from framekit.llm.filter_audit import audit_filters, text_facts
from framekit.llm.host_trust import judge_pages
from framekit.llm.hypervectors import language_of, learn_languages
from framekit.llm.identifiers import personal_data
from framekit.llm.jaccard_join import jaccard_components
from framekit.llm.licenses import license_scan, word_counts
from framekit.llm.multiprobe import nearest
from framekit.llm.packing import pack_documents
from framekit.llm.prefix_tokens import prefix_counts
from framekit.llm.shared import read_table
from framekit.llm.templates import find_leaks
from framekit.llm.word_quality import learn_quality, learn_word_vectors, quality_of

MOST_TOKENS = 1024


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's secrets, by keyword, by prefix and by format."""
    docs = read_table(spark, tables_dir, "documents")
    automaton = learn_formats(known_credentials(docs), character_pairs(docs))
    return docs.select("doc_id", secret_scan(F.col("text"), automaton).alias("found")).select("doc_id", "found.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names or units."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's licence phrases and the licences they and known notices name."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", license_scan(F.col("text"), word_counts(docs)).alias("found")).select("doc_id", "found.*")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's personal data, by format and by the words before it."""
    return personal_data(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return judge_pages(read_table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(), MOST_TOKENS)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a sequence."""
    docs = read_table(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), prefix_counts(F.col("text"), tokenizer_file()).alias("count"))
    return counted.select("doc_id", "n_bytes", F.col("count.total").alias("n_tokens"), (F.col("count.total") > MOST_TOKENS).alias("over_limit"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    prototypes = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of shingles and the component of near-duplicates it is in."""
    return jaccard_components(read_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five common filters remove in every order, by language.

    A: few words; B: repeated words; C: many capitals; D: symbols; E: copies.
    """
    facts = text_facts(read_table(spark, tables_dir, "documents"), keep=("lang",))
    marks = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    filters = {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 3 * F.col("n_chars"),
        "D": F.col("n_symbols") > 0,
        "E": F.col("is_copy"),
    }
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return audit_filters(facts.join(marks, "doc_id", "left"), filters, F.col("lang"), losses)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality, learned from two thirds of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    network = learn_quality(docs, labels.where(~held_out), learn_word_vectors(docs))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer lie over each document."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
