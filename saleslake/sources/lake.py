"""The lake: one catalog database, one root folder, three layers.

Layout under the lake root::

    <root>/bronze/<table>/   raw copies of source tables, Avro
    <root>/silver/<table>/   refined tables, Snappy Parquet
    <root>/gold/<table>/     denormalised sales, Snappy Parquet, partitioned
    <root>/_runs/            record of committed table writes (see plans.lake)

Every write of a table goes to a new version folder below the table's
folder and becomes visible only when the catalog entry is switched to it.
A write that fails part-way therefore leaves the previous table untouched,
a rerun replaces the whole table (stale partitions included), and readers
never see half a write.  Where the new version has the columns of the old one
and no partitions, the entry is pointed to the new folder in one step.  Other
switches rename two entries; a job that dies between them leaves the old table
under a second name, and opening the lake puts it back once the switch is too
old to be still running.  Tables are always read by name.

Replaced versions stay on disk until ``plans.retention`` removes them.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.sources import storage

# Spark's built-in Avro file format, addressed by class name so that no
# extra package option is needed on the session.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
PARQUET = "parquet"

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"

ROOT_CONF = "spark.saleslake.root"

# Catalog names of tables being written and of tables being replaced.
STAGING = "_staging_"
REPLACED = "_replaced_"
# Follows the table's name in a replaced entry, before the second of the switch.
SWITCHED_AT = "__at_"
# A switch is a few catalog calls; after so many seconds its job counts as dead.
LONGEST_SWITCH = 600

PARTITIONS_PER_STATEMENT = 100

# Option of tables whose files may also lie in folders below the table's own.
SUBFOLDERS = "recursiveFileLookup"


class LocationNotEmpty(RuntimeError):
    """A table would be created over files that no registered table owns."""


@dataclass(frozen=True)
class Layout:
    """How a table is stored: file format, options, partitions and buckets."""

    fmt: str = PARQUET
    options: dict = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int = 1

    def ddl_clauses(self) -> str:
        parts = []
        if self.partition_by:
            parts.append("PARTITIONED BY (" + ", ".join(f"`{c}`" for c in self.partition_by) + ")")
        if self.bucket_by:
            cols = ", ".join(f"`{c}`" for c in self.bucket_by)
            parts.append(f"CLUSTERED BY ({cols}) INTO {self.buckets} BUCKETS")
        return " ".join(parts)


RAW_LAYOUT = Layout(fmt=AVRO)
REFINED_LAYOUT = Layout(fmt=PARQUET, options={"compression": "snappy"})


def default_root(spark: SparkSession) -> str:
    """Base folder for lakes: ``spark.saleslake.root`` or the warehouse."""
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/saleslake"


VERSION_TIME = "%Y%m%dT%H%M%S"


def _new_version(written: _dt.datetime | None = None) -> str:
    stamp = (written or _dt.datetime.now(_dt.timezone.utc)).strftime(VERSION_TIME)
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass
class Lake:
    spark: SparkSession
    root: str
    database: str
    #: Version folders that this object has written.
    written: set[str] = field(default_factory=set)

    # -- names and places -------------------------------------------------
    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def tables(self) -> list[str]:
        listed = self.spark.catalog.listTables(self.database)
        return sorted(t.name for t in listed if not t.isTemporary and not t.name.startswith((STAGING, REPLACED)))

    def _description(self, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()
        return {r.col_name: r.data_type for r in rows}

    def provider(self, table: str) -> str:
        """The file format of ``table``."""
        return self._description(table).get("Provider") or PARQUET

    def table_location(self, table: str) -> str | None:
        return self._description(table).get("Location")

    def reads_subfolders(self, table: str) -> bool:
        return f"{SUBFOLDERS}=true" in self._description(table).get("Storage Properties", "")

    def read_subfolders(self, table: str) -> None:
        """Let ``table``, which has no partitions, also hold the files in folders below its own."""
        if not self.reads_subfolders(table):
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET SERDEPROPERTIES ('{SUBFOLDERS}' = 'true')")

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """``df`` computed once, as files under the lake root, for several writes; removed afterwards."""
        folder = f"{self.root}/_staged/{_new_version()}"
        df.write.option("compression", "zstd").parquet(folder)
        try:
            yield self.spark.read.schema(df.schema).parquet(folder)
        finally:
            storage.remove_folder(self.spark, folder)

    # -- writing ----------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        table: str,
        location: str,
        layout: Layout = REFINED_LAYOUT,
        mode: str = "overwrite",
        written: _dt.datetime | None = None,
    ) -> DataFrame:
        """Store ``df`` as ``table`` with files under ``location``.

        ``mode`` is ``overwrite`` (replace the whole table), ``ignore``
        (create only if the table is not registered; refuse a location that
        already holds files no registered table owns) or ``error`` (fail if
        the table exists).  ``written`` dates the version, by default now.
        Returns the stored table read back by name.
        """
        if mode not in ("overwrite", "ignore", "error"):
            raise ValueError(f"unsupported write mode {mode!r}")
        if self.exists(table):
            if mode == "ignore":
                return self.read(table)
            if mode == "error":
                raise RuntimeError(f"table {table} already exists")
        elif mode in ("ignore", "error") and storage.location_has_files(self.spark, location):
            raise LocationNotEmpty(
                f"{location} holds files but no registered table {table}; refusing to write over them"
            )
        version = f"{location.rstrip('/')}/{_new_version(written)}"
        staging = f"{STAGING}{table}_{uuid.uuid4().hex[:8]}"
        self._write_staging(df, staging, version, layout)
        self._swap(staging, table)
        return self.read(table)

    def _write_staging(self, df: DataFrame, staging: str, path: str, layout: Layout) -> None:
        """Write ``df`` with ``layout`` to a new folder and register it as ``staging``."""
        writer = df.write.format(layout.fmt).options(**layout.options).option("path", path)
        if layout.partition_by:
            writer = writer.partitionBy(*layout.partition_by)
        if layout.bucket_by:
            writer = writer.bucketBy(layout.buckets, *layout.bucket_by)
        self.written.add(path)
        writer.mode("error").saveAsTable(self.qualified(staging))

    def _only_files_differ(self, staging: str, table: str) -> bool:
        """Whether ``table`` becomes ``staging`` by a change of its folder alone."""
        new, old = self._description(staging), self._description(table)
        if "# Partition Information" in new or "# Partition Information" in old:
            return False
        alike = ("Provider", "Num Buckets", "Bucket Columns", "Storage Properties")
        return self.read(staging).schema == self.read(table).schema and all(new.get(k) == old.get(k) for k in alike)

    def _swap(self, staging: str, table: str) -> None:
        """Make ``staging`` the table; the files of the old one stay, so readers that began on them can finish."""
        if self.exists(table) and self._only_files_differ(staging, table):
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{self.table_location(staging)}'")
            self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")
            self.spark.sql(f"DROP TABLE {self.qualified(staging)}")
            return
        # The old entry is kept under another name until the new one stands.
        replaced = f"{REPLACED}{table}{SWITCHED_AT}{int(time.time())}"
        if self.exists(table):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(replaced)}")
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} RENAME TO {self.qualified(replaced)}")
        try:
            self.spark.sql(f"ALTER TABLE {self.qualified(staging)} RENAME TO {self.qualified(table)}")
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                raise
            # Another job has put a table there meanwhile; the later write replaces it.
            self._swap(staging, table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(replaced)}")

    def restore_interrupted(self, older_than: float = LONGEST_SWITCH) -> None:
        """Undo table switches that a stopped job left half done.

        A table that lost its name gets it back; where the new table already
        stands, the old entry goes.  Switches begun in the last ``older_than``
        seconds may still be running and are left alone.
        """
        for entry in (t.name for t in self.spark.catalog.listTables(self.database) if t.name.startswith(REPLACED)):
            table, _, begun = entry.removeprefix(REPLACED).partition(SWITCHED_AT)
            if time.time() - int(begun or 0) < older_than:
                continue
            if self.exists(table):
                self.spark.sql(f"DROP TABLE {self.qualified(entry)}")
            else:
                self.spark.sql(f"ALTER TABLE {self.qualified(entry)} RENAME TO {self.qualified(table)}")

    def in_columns_of(self, df: DataFrame, table: str) -> DataFrame:
        """``df`` with exactly the columns of ``table``, null where it lacks one."""
        given = {f.name for f in df.schema.fields}
        return df.select(
            *[
                F.col(f.name) if f.name in given else F.lit(None).cast(f.dataType).alias(f.name)
                for f in self.read(table).schema.fields
            ]
        )

    def append(self, df: DataFrame, table: str) -> DataFrame:
        """Append ``df`` to ``table`` by column name, widening the table's schema.

        Columns new to the table are added to its registered schema first, so
        earlier files read them as null; table columns the batch lacks are
        filled with null.  The table's existing files are kept.
        """
        current = self.read(table)
        have = {f.name for f in current.schema.fields}
        added = [f for f in df.schema.fields if f.name not in have]
        if added:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
            if self.provider(table) == AVRO:
                # Avro tables cannot be altered in place; the same files are
                # registered under the widened schema, which then replaces the entry.
                widened = [*current.schema.fields, *added]
                ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in widened)
                staging = f"{STAGING}{table}_{uuid.uuid4().hex[:8]}"
                self.spark.sql(
                    f"CREATE TABLE {self.qualified(staging)} ({ddl}) USING {AVRO} LOCATION '{self.table_location(table)}'"
                )
                if self.reads_subfolders(table):
                    self.read_subfolders(staging)
                self._swap(staging, table)
            else:
                self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({cols})")
        aligned = self.in_columns_of(df, table)
        aligned.write.format(self.provider(table)).mode("append").saveAsTable(self.qualified(table))
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")
        return self.read(table)

    def replace_partitions(
        self, rows: DataFrame, table: str, layout: Layout, touched: list[tuple]
    ) -> DataFrame:
        """Replace the partitions ``touched`` of a partitioned table with ``rows``.

        ``rows`` holds the complete new contents of those partitions (and of
        no others).  They are written to a new version folder and registered as
        a table of their own, which then takes in the other partitions where
        they lie, unread, and replaces the table in one switch.  Readers see all
        of the change or none of it, and repeating the call gives the same table.
        """
        if not touched:
            return self.read(table)
        staging = f"{STAGING}{table}_{uuid.uuid4().hex[:8]}"
        location = self.table_location(table) or self.root
        version = f"{location.rstrip('/').rsplit('/', 1)[0]}/{_new_version()}"
        self._write_staging(rows, staging, version, layout)
        kept = {v: folder for v, folder in self.partition_folders(table).items() if v not in set(touched)}
        self._add_partitions(staging, layout.partition_by, kept)
        self._swap(staging, table)
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")
        return self.read(table)

    def _add_partitions(self, table: str, columns: tuple[str, ...], folders: dict[tuple, str]) -> None:
        entries = [f"PARTITION ({_partition_spec(columns, v)}) LOCATION '{folder}'" for v, folder in folders.items()]
        for k in range(0, len(entries), PARTITIONS_PER_STATEMENT):
            added = " ".join(entries[k : k + PARTITIONS_PER_STATEMENT])
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD {added}")

    def partitions(self, table: str) -> dict[tuple, str]:
        """The catalog's partitions of ``table``: typed values -> relative folder.

        Read from catalog metadata (``SHOW PARTITIONS``), not from the data.
        """
        from urllib.parse import unquote

        schema = self.read(table).schema
        out = {}
        for row in self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect():
            folder = row[0]
            values = []
            for part in folder.split("/"):
                name, raw = part.split("=", 1)
                text = unquote(raw)
                if text == "__HIVE_DEFAULT_PARTITION__":
                    values.append(None)
                elif isinstance(schema[unquote(name)].dataType, T.IntegralType):
                    values.append(int(text))
                else:
                    values.append(text)
            out[tuple(values)] = folder
        return out

    def _partition_location(self, table: str, spec: str) -> str:
        rows = self.spark.sql(f"DESCRIBE FORMATTED {self.qualified(table)} PARTITION ({spec})").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    def partition_folders(self, table: str) -> dict[tuple, str]:
        """Where each partition of ``table`` lies; none for a table without partitions."""
        if "# Partition Information" not in self._description(table):
            return {}
        columns = self.partition_columns(table)
        return {v: self._partition_location(table, _partition_spec(columns, v)) for v in self.partitions(table)}

    def partition_columns(self, table: str) -> tuple[str, ...]:
        return tuple(c.name for c in self.spark.catalog.listColumns(f"{self.database}.{table}") if c.isPartition)

    def register(
        self, table: str, location: str, layout: Layout, schema: T.StructType, borrowed: dict[tuple, str] | None = None
    ) -> DataFrame:
        """Register existing files at ``location`` as ``table`` with the schema they were written with.

        ``borrowed`` are partitions that lie in other folders.
        """
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({columns}) USING {layout.fmt} "
            f"{layout.ddl_clauses()} LOCATION '{location}'"
        )
        if layout.partition_by:
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} RECOVER PARTITIONS")
            self._add_partitions(table, layout.partition_by, borrowed or {})
        else:
            self.read_subfolders(table)
        return self.read(table)


def _sql_literal(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(columns: tuple[str, ...], values: tuple) -> str:
    return ", ".join(f"`{c}`={_sql_literal(v)}" for c, v in zip(columns, values))


def open_lake(spark: SparkSession, root: str | None = None, database: str = "saleslake") -> Lake:
    """Open (creating if needed) the lake ``database`` rooted at ``root``."""
    root = (root or f"{default_root(spark)}/{database}").rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    lake = Lake(spark, root, database)
    lake.restore_interrupted()
    return lake


def new_lake(spark: SparkSession, prefix: str = "lake") -> Lake:
    """A new, empty lake with a unique name under the default root."""
    return open_lake(spark, database=f"{prefix}_{uuid.uuid4().hex[:12]}")
