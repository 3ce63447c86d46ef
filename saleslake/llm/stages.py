"""Stages of the corpus pipeline: (spark, documents, folder) -> documents.

Each keeps the columns of ``documents``, whatever they are, except the last,
which returns training sequences piece by piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import decontamination, jobs, ngram_join, packing, quality_ledger, surrogates


def keep_good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_ledger.keep(documents, "v2")


def keep_one_per_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates (five-word shingles, 80% alike) the document with the smallest id."""
    return ngram_join.keep_one_per_group(documents)


def keep_uncontaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.keep_clean(documents, benchmark)


def replace_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data in their texts."""
    whole = documents.select("text", F.struct("*").alias("row"))
    replaced = surrogates.replace_personal_data(whole, jobs.surrogate_key(spark))
    return replaced.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens: the ids of each piece and its place."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.place_pieces(packing.cut_pieces(documents, tokenizer))
