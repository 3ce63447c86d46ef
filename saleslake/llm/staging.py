"""Intermediate tables and files in the shared folder that the session names."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from saleslake.sources.storage import qualify, remove_folder

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new path, seen by every executor, for files of one run.

    It lies under ``spark.checkpoint.dir``.  Where neither that setting nor a
    checkpoint folder of the running session exists, a temporary folder becomes
    the checkpoint folder of a local session; on a cluster, whose executors
    would not share it, that is an error.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not (context.master == "local" or context.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="saleslake-")
        context.setCheckpointDir(base)
    return f"{qualify(spark, base).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stage(df: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once as a shared Parquet table and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a
    recomputation, and later plans see the table's true size.
    """
    folder = shared_folder(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(folder)
    staged = df.sparkSession.read.schema(df.schema).parquet(folder)
    _folders[staged] = folder
    return staged


def discard(*staged: DataFrame) -> None:
    """Remove the tables behind results of ``stage`` that no later plan reads."""
    for df in staged:
        remove_folder(df.sparkSession, _folders.pop(df))
