"""Ready-to-run jobs of the corpus operators: ``job(spark, folder)`` over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import class_model, decontamination, fingerprints, language_id, near_duplicates, packing, prefix_trie, repeated_spans, secrets, token_counts, tokenizer_alignment, toxicity, vector_search


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, folder))


def token_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token count of every document, and whether it exceeds 2048."""
    return token_counts.count_tokens(documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.identify_languages(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk fingerprints of every document and of its edited form, and how alike they are."""
    return fingerprints.fingerprint_documents(documents(spark, folder))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under word frequencies and under word classes."""
    return class_model.score_held_out(documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words and items of the benchmark found in every document."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.find_contamination(documents(spark, folder), benchmark).drop("text_key")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.score_toxicity(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credential candidates of every document with the forest's verdict."""
    return secrets.find_secrets(documents(spark, folder))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of near copies of every document."""
    return near_duplicates.link_documents(documents(spark, folder))


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and spans removed from every document because they occurred earlier, and a digest of the rest."""
    removed = repeated_spans.remove_repeats(documents(spark, folder))
    total = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])
    return removed.select("doc_id", "n_bytes", total.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens correspond in every document, with corpus-wide counts of linked pairs."""
    return tokenizer_alignment.align_documents(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    return vector_search.largest_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def conversation_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations, with what storing shared openings once would save."""
    return prefix_trie.shared_openings(spark.read.parquet(f"{folder}/conversations.parquet"))
