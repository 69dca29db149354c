"""Corpus reports over a folder of tables: one row per document, read from ``<folder>/documents.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from demandline.llm import byte_pairs, credentials, decontaminate, doubling, fingerprints, html_text, interpolation, jaccard_join, languages, repeated_bytes, toxicity

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file(folder: str | None = None) -> str:
    """The vocabulary's path in a folder of tokenizer files, TOKENIZER_DIR unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, with the parts of split credentials."""
    return credentials.secret_digest(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    return decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document's token ids and of the text that they decode to."""
    return byte_pairs.token_digest(_table(spark, folder, "documents"), byte_pairs.read_ranks(rank_file()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; one fold in five is held out from learning."""
    return languages.language_report(_table(spark, folder, "documents"))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when long repeated byte strings are removed."""
    return repeated_bytes.repeat_digest(_table(spark, folder, "documents"))


def repeated_word_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when long repeated word sequences are removed."""
    return doubling.repeat_digest(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, which share 85 % of their sequences of four words."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"), size=4, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of each web page."""
    return html_text.extract(_table(spark, folder, "pages"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, against an edited copy and the next document."""
    return fingerprints.edit_report(_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a language model of the corpus."""
    return interpolation.score_report(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from ``labels``; one fold in three is held out."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
