"""Micro-batches of a stream added exactly once to a stored table that other jobs write as well.

A batch is written beside the table first.  Then a record names its folder, and
that folder moves into the table's own, where readers see it whole at once.  A
batch that runs again after a stop goes on from there: without a record it is
written anew, with one it only moves if it has not yet.  The records are thus
the durable list of batches that the table holds.

The table's other files stay as they are, and batch jobs may append meanwhile.
A job that replaces the whole table must not run at the same moment.  On object
stores that copy files to rename a folder, readers may see part of a batch until
the copy ends, so keep such tables on a file system with atomic renames.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from saleslake.sources import storage
from saleslake.sources.lake import Lake


def _records(lake: Lake, table: str) -> str:
    return f"{lake.root}/_streams/{table}"


def held_batches(lake: Lake, table: str) -> list[int]:
    """Numbers of the batches that were written for ``table``, in order."""
    return sorted(int(name.removesuffix(".batch")) for name in storage.read_texts(lake.spark, _records(lake, table), ".batch"))


def _write_beside(lake: Lake, batch: DataFrame, table: str, batch_id: int) -> str:
    """Write a batch in the table's columns and format; the name of its folder is recorded once it is complete."""
    name = f"batch-{batch_id}-{uuid.uuid4().hex[:8]}"
    lake.in_columns_of(batch, table).write.format(lake.provider(table)).save(f"{_records(lake, table)}/written/{name}")
    storage.write_text_atomically(lake.spark, f"{_records(lake, table)}/{batch_id}.batch", name)
    return name


def add_batch(lake: Lake, batch: DataFrame, table: str, batch_id: int) -> None:
    """Add batch number ``batch_id`` to ``table`` unless the table has it already."""
    lake.read_subfolders(table)
    recorded = storage.read_text(lake.spark, f"{_records(lake, table)}/{batch_id}.batch")
    name = recorded or _write_beside(lake, batch, table, batch_id)
    written = f"{_records(lake, table)}/written/{name}"
    if storage.location_exists(lake.spark, written):
        storage.move_folder(lake.spark, written, f"{lake.table_location(table)}/{name}")
    lake.spark.sql(f"REFRESH TABLE {lake.qualified(table)}")
