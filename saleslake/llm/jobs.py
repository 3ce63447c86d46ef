"""The operators applied to the whole tables of a source folder.

Every job takes (spark, folder) and returns one row per document, page or
piece, with digests of the operator's real output where that is large.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import (
    decontamination, hidden_markov, language_id, ngram_join, packing, quality_classifier, quality_ledger, simhash, surrogates, token_files, warc,
)
from saleslake.llm.staging import shared_folder

SURROGATE_KEY_CONF = "spark.saleslake.surrogateKey"


def surrogate_key(spark: SparkSession) -> str:
    """The session's secret key for surrogates.

    Where none is set, each run draws a key of its own that nobody keeps: the
    surrogates of two runs then differ.
    """
    return spark.conf.get(SURROGATE_KEY_CONF, None) or secrets.token_hex(32)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their place in training sequences of 2048 tokens."""
    pieces = packing.cut_pieces(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.place_pieces(digests)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document as binary files and describe what they hold."""
    target = shared_folder(spark, "token-files")
    parts = token_files.write_token_files(_table(spark, folder, "documents"), target, _tokenizer("word_bpe_49k.json"), end_id=2)
    stored = token_files.read_token_files(spark, target, parts)
    return stored.select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return surrogates.replace_personal_data(_table(spark, folder, "documents"), surrogate_key(spark))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for every document."""
    entries = quality_ledger.ledger(_table(spark, folder, "documents").select("doc_id", "text"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_ledger.passes("v1")).alias("base_failed"), quality_ledger.passes("v2").alias("kept"), "failed_rules",
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90% alike."""
    return ngram_join.near_duplicate_groups(_table(spark, folder, "documents"), width=3, percent=90)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints, over four-word shingles, differ in at most 4 of 64 bits."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), width=4)


def _remainder(divisor: int):
    """A document's share of a fixed split by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    documents = _table(spark, folder, "documents")
    model = language_id.train(documents.where(_remainder(3) != 1))
    return language_id.predict(documents, *model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score"
    )


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade of every document: 2 for good prose without abuse, 1 for a failing on one count, 0 on both."""
    documents = _table(spark, folder, "documents")
    ratings = _table(spark, folder, "labels").select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))
    graded = quality_classifier.grade(documents, *quality_classifier.train(documents, ratings))
    return graded.withColumn("kept", F.col("p_top") >= 0.5)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and list what reading them back gives."""
    target = shared_folder(spark, "archives")
    archives = warc.write_archives(warc.with_first_copy(_table(spark, folder, "pages")), target)
    return warc.read_archives(archives, target).drop("payload")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a hidden Markov model learnt from nine tenths of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", (_remainder(10) == 0).alias("held_out"))
    training = documents.where(~F.col("held_out"))
    counts = hidden_markov.count_words(training)
    words = hidden_markov.vocabulary(counts)
    return hidden_markov.score(documents, counts, words, hidden_markov.train(training, words))
