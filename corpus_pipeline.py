"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, sf_dir), works on all documents that the one before it kept and
returns a DataFrame, which is written and read again for the next. All but the last return the
columns of documents. Run it as ``run(spark, folder)``, with documents.parquet in the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravitas.llm import bpe, jobs, language, line_dedup, mixing, ngram_join
from gravitas.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts without letters and texts far from every language; fill in missing langs."""
    found = language.identify(docs, language.fit(docs)).filter("not rejected")
    return found.select(*[F.coalesce("lang", "lang_pred").alias("lang") if c == "lang" else c for c in docs.columns])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out repeated lines, and documents of which they leave only blank lines or none."""
    left = line_dedup.dedup_lines(docs)
    return left.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        *[F.length("text").cast("long").alias("n_chars") if c == "n_chars" else c for c in docs.columns])


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word n-grams.

    Rows that repeat a doc_id are one document. Of rows without doc_id, equal texts count once.
    """
    groups = ngram_join.ngram_components(docs)
    others = materialize(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("other")).distinct(), "duplicates")
    left = docs.join(others, docs["doc_id"] == others["other"], "left_anti")
    nameless = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return left.withColumn("nameless", nameless).dropDuplicates(["doc_id", "nameless"]).select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take and repeat documents so that sources weigh 1, 2, 3 in turn."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    return bpe.round_trip(docs, jobs.tokenizer()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "text")


STAGES = [
    ("language", known_languages),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_of_near_duplicates),
    ("source_mix", source_mix),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written before the next."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
