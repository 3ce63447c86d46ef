"""Prepare a raw document corpus for language-model training.

The stages run in order, each over everything that its predecessor kept, with
Parquet between them: drop documents that fail the quality rules, keep one of
each group of near duplicates, drop documents with benchmark passages, replace
personal data, and pack what is left into training sequences.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.llm import stages
from saleslake.llm.staging import stage

STAGES = [
    ("quality rules", stages.keep_good_documents),
    ("near duplicates", stages.keep_one_per_group),
    ("benchmark decontamination", stages.keep_uncontaminated),
    ("personal data", stages.replace_personal_data),
    ("sequence packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
