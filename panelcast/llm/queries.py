"""Corpus jobs over the tables of a data folder; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (byte_bpe, edit_sketch, embedding_dedup, filter_audit, language_id, lm_scoring, packing, quality,
                           resampling, simhash, token_counts, token_files, warc)
from panelcast.llm.columns import crc32_remainder
from panelcast.session import work_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
HELD_OUT_REMAINDER = 2


def vocabulary(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of at most 4096 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), vocabulary(WORD_VOCABULARY))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding among those with its label."""
    return embedding_dedup.link_embeddings(table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures of all pages, written as WARC archives and read back in index order."""
    folder = work_dir(spark, "warc")
    archives = warc.write_archives(table(spark, data_dir, "pages"), f"{folder}/archives")
    return warc.index_archives(archives, f"{folder}/index").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "key", "archive", "position")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model learnt from nine tenths of them."""
    return lm_scoring.score_texts(table(spark, data_dir, "documents"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE token count of every document, with digests of its ids and of the text decoded from them."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.round_trip_digests(documents, vocabulary(BYTE_RANKS)).select("doc_id", "tokens.*")


def token_file_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document in binary token files, read back from them."""
    parts = token_files.write_token_files(table(spark, data_dir, "documents"), work_dir(spark, "tokens"),
                                          vocabulary(WORD_VOCABULARY))
    return token_files.read_token_files(parts)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts, probability of good quality and verdict for every document."""
    return quality.judge_quality(table(spark, data_dir, "documents"))


def with_language(documents: DataFrame, output: str = "language") -> DataFrame:
    """Add the predicted language, learnt from three quarters of the labelled documents."""
    labelled = documents.where(crc32_remainder("doc_id", 4) != HELD_OUT_REMAINDER)
    return language_id.predict_language(documents, language_id.learn_profiles(labelled), output=output)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return with_language(table(spark, data_dir, "documents").select("doc_id", "text", "lang")).select(
        "doc_id", (crc32_remainder("doc_id", 4) == HELD_OUT_REMAINDER).alias("held_out"),
        F.col("language.lang").alias("lang_pred"), "language.score")


def unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram vocabulary pieces and of characters of every document."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, vocabulary(PIECE_MODEL)).select(
        "doc_id", "n_tokens", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and place of every document in a draw of a tenth that prefers those like the benchmark texts."""
    return resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-sensitive fingerprint of every document, compared with an edited version and with the next document."""
    return edit_sketch.compare_edits(table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from each source, at every step of every order of them."""
    return filter_audit.audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
