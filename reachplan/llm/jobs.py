"""The operators of this package applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and reads ``documents``, ``embeddings``,
``benchmark`` and ``labels`` as it needs them. Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachplan.llm import (
    embedding_dedup,
    language,
    license_scan,
    line_dedup,
    packing,
    passage_dedup,
    phrase_index,
    quality,
    simhash_dedup,
    source_divergence,
    token_counts,
    toxicity,
    vector_codes,
)
from reachplan.llm.common import crc_remainder, read_table, write_once
from reachplan.llm.tokens import tokenizer_file


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that several documents share, one row for each occurrence."""
    return passage_dedup.repeated_passages(read_table(spark, data_dir, "documents"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal embeddings and each vector's number of links."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity severity of every document."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.severity(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc_remainder("doc_id", 4) == 2
    model = language.train(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every line and whether it stays."""
    return line_dedup.line_groups(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark items, with a digest of the items' ids."""
    found = phrase_index.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by fingerprint."""
    return simhash_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1024."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = crc_remainder("doc_id", 5) == 0
    model = quality.train(docs, labels.where(~held_out))
    return quality.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every embedding with its error, the error of its label, and a digest of the codebooks."""
    found = vector_codes.compress(read_table(spark, data_dir, "embeddings"))
    codes = write_once(found.codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(vector_codes.codebooks_text(found.codebooks).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases of every document with their first and last place, and the labels of all licences found."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    phrases = F.filter("spans", lambda s: s.is_phrase)
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")
    starts = F.transform(phrases, lambda s: s["first"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"), F.col("best_share").alias("score"),
    )


def source_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the wording between the sources of each language, and their marked terms."""
    return source_divergence.audit(read_table(spark, data_dir, "documents"))
