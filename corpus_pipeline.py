"""Cleans a corpus in stages, each written before the next one reads it.

Kept are documents with text in some language, one of each group of near
duplicates, without benchmark passages and without secrets. The last stage
turns them into token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from demandline.llm import byte_pairs, credentials, decontaminate, jaccard_join, languages
from demandline.llm.graph import saved, shared_folder
from demandline.llm.reports import rank_file


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, learned from the labelled ones; ``lang`` keeps its value.

    Where no document is labelled there is no language to tell, and every text with a letter stays.
    """
    model = languages.learn(docs, F.lit(True))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify(docs, model)
    return found.where(F.col("lang_pred") != languages.UNDETERMINED).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, or one without an id if no row has any.

    Rows are told apart by their id and their text, so a text that shares its id with a copy stays. Of equal
    rows one stays, except of rows without words.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("code"))
    row = row.cast(f"struct<unnamed: boolean, doc_id: {docs.schema['doc_id'].dataType.simpleString()}, code: bigint>")  # all fields nullable, as Arrow's
    groups = jaccard_join.similar_groups(docs.select(row.alias("row"), "text"), doc_id="row").where("n_shingles > 0")
    copied = ~F.col("doc_id").eqNullSafe(F.col("component_id"))
    marked = groups.groupBy("doc_id").agg(F.max(copied).alias("copied"), F.count("*").alias("times")).where("copied or times > 1")
    marked = saved(marked.select(F.col("doc_id.doc_id").alias("marked_id"), F.col("doc_id.code").alias("marked_code"), "copied"))
    same = F.col("doc_id").eqNullSafe(F.col("marked_id")) & (F.xxhash64("text") == F.col("marked_code"))
    repeated = docs.join(marked.where("not copied"), same).dropDuplicates(["marked_id", "marked_code"])
    return docs.join(marked, same, "left_anti").unionByName(repeated.select(docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark passage occurs. Rows that share an id, or have none, are judged by their own text."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    row = F.struct("doc_id", F.xxhash64("text").alias("code"))
    found = decontaminate.find_passages(docs.select(row.alias("doc_id"), "text"), items)
    leaked = found.where(F.size("hits") > 0).select("doc_id.*").distinct().toDF("leaked_id", "leaked_code")
    same = F.col("doc_id").eqNullSafe(F.col("leaked_id")) & (F.xxhash64("text") == F.col("leaked_code"))
    return docs.join(leaked, same, "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` counted anew."""
    clean = credentials.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else clean


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids) of every document."""
    return byte_pairs.encode(docs, byte_pairs.read_ranks(rank_file()))


STAGES = [
    ("language", with_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``; what they write stays in the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
