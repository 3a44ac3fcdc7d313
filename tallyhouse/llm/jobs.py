"""Jobs over the corpus tables: each takes a Spark session and the input folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    alignment,
    decontamination,
    disclosure,
    language,
    line_dedup,
    manifest,
    mixing,
    near_duplicates,
    packing,
    quality,
    token_counts,
    url_trust,
)
from tallyhouse.sources.tables import open_table


def token_counts_per_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = open_table(spark, source_dir, "documents")
    return token_counts.count_tokens(docs, vocabulary, 512).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = open_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    learned = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), learned).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return url_trust.judge_urls(open_table(spark, source_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    return mixing.mix_sources(open_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_quality(open_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    docs = open_table(spark, source_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs, size=4).select("doc_id", "n_shingles", "component_id", "kept")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how many and which of its lines (from 0) repeat earlier ones and are taken out."""
    return line_dedup.dedup_lines(open_table(spark, source_dir, "documents")).select("doc_id", "n_removed", "removed")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data or terms that reveal it."""
    found = disclosure.find_personal_data(open_table(spark, source_dir, "documents").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(disclosure.describe(F.col("base")).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), digest, disclosure.describe(F.col("spans")).alias("spans"))


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return decontamination.contaminated(open_table(spark, source_dir, "documents"), open_table(spark, source_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level encoding and of a piece model correspond in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = open_table(spark, source_dir, "documents")
    return alignment.align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """A manifest of the documents, checked against a copy in which a seventh of them has one character more."""
    docs = open_table(spark, source_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claimed = {"n_chars": F.when(tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    proofs = manifest.prove_rows(docs, ["doc_id", "source", "lang", "n_chars", "text"], "lang", "doc_id", claimed)
    return proofs.withColumn("proof_sha256", F.sha2("siblings", 256)).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of up to 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(open_table(spark, source_dir, "documents"), vocabulary, 2048)
