"""Corpus jobs of ``(spark, root)`` over the tables in the folder ``root``."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravitas.llm import bpe, divergence, language, licenses, line_dedup, mixing, ngram_join, token_files, toxicity, vector_codes


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def ngram_jaccard_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups: documents linked by 85 % common four-word n-grams.

    Returns doc_id, n_shingles and component_id, the group's smallest doc_id.
    """
    return ngram_join.ngram_components(documents(spark, root), size=4, percent=85)


def tokenizer(folder: str | None = None) -> bpe.Vocabulary:
    """The 50,257-id byte-level tokenizer in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return bpe.Vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the texts decoded from them."""
    return bpe.round_trip_digests(documents(spark, root), tokenizer())


def token_sequence_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token sequences of equal length and list what the files hold."""
    return token_files.read_documents(token_files.write_sequences(documents(spark, root), tokenizer()))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all documents, by a model fitted on three quarters of them."""
    docs = documents(spark, root).select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(language.held_out(F.col("doc_id")), F.lit(False)))
    model = language.fit(docs.filter("not held_out"))
    return (language.identify(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score", "rejected"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with sources weighing 1, 2, 3 in turn."""
    return mixing.mix_sources(documents(spark, root), weights=(1, 2, 3), most=3).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones, exactly or nearly."""
    return line_dedup.dedup_lines(documents(spark, root)).select("doc_id", "n_lines", "n_removed", "text")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of all documents, and which are kept for a make-up near that of their language."""
    return divergence.judge(documents(spark, root))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in all documents."""
    return licenses.find_notices(documents(spark, root))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Chance of each document to be toxic, by a model fitted on two thirds of the labelled ones."""
    docs = documents(spark, root).select("doc_id", "text").withColumn("held_out", toxicity.held_out(F.col("doc_id")))
    model = toxicity.fit(docs.filter("not held_out"), spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.score(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def vector_compression(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings with their errors, and a digest of the codebooks."""
    codes, books = vector_codes.compress(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_label_errors(codes.drop("embedding")).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
