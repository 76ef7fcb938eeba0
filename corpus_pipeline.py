"""Prepare a corpus for training: drop what has no language, poor texts and near-copies, then pack the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import packing, quality, queries, simhash
from panelcast.llm.columns import new_name
from panelcast.llm.language_id import UNDETERMINED
from panelcast.session import work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text has a language; null texts and texts without a letter go."""
    name = new_name(docs, "_language")
    return queries.with_language(docs, output=name).where(F.col(name)["lang"] != UNDETERMINED).drop(name)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality rules judge good; unlike texts under one id are judged each."""
    name = new_name(docs, "_row_key")
    keyed = docs.withColumn(name, F.struct("doc_id", F.xxhash64("text").alias("text")))
    kept = quality.judge_quality(keyed, id_column=name).where("kept").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(kept, keyed[name].eqNullSafe(kept["key"]), "left_semi").drop(name)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences: one row per piece."""
    return packing.pack_documents(docs, queries.vocabulary(queries.WORD_VOCABULARY))


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written and read by the next."""
    docs, folder = queries.table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
