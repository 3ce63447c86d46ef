"""Reading the operational source tables.

The marketplace's source systems hand over one table per entity.  In a file
drop each table is ``<folder>/<name>.parquet`` (a file or a directory of
files).  Every job in the library takes the folder as an argument and reads
tables through :func:`read_source`, so the same job runs over a local test
folder or a shared cluster path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names of the source tables, as the operational databases call them.
USERS = "users"
VENUE = "venue"
CATEGORY = "category"
CALENDAR = "calendar"
EVENTS = "performances"
LISTING = "listing"
SALES = "ticket_sales"
SALES_CHANGES = "sales_changes"

SOURCE_TABLES = (USERS, VENUE, CATEGORY, CALENDAR, EVENTS, LISTING, SALES, SALES_CHANGES)


def source_path(folder: str, name: str) -> str:
    """Location of source table ``name`` inside a source folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a whole source table with the schema stored in its files."""
    return spark.read.parquet(source_path(folder, name))


def folder_tables(spark: SparkSession, folder: str, names: tuple[str, ...] | None = None) -> list[str]:
    """Source tables present in a folder: the stems of its ``*.parquet`` entries.

    ``names`` restricts discovery to one system's tables when a folder is
    shared by several systems.
    """
    from saleslake.sources import storage

    found = [n[: -len(".parquet")] for n in storage.child_names(spark, folder) if n.endswith(".parquet")]
    if names is not None:
        found = [n for n in found if n in names]
    return sorted(found)


class SourceTables:
    """Lazy accessor for the source tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __call__(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)

    @property
    def users(self) -> DataFrame:
        return self(USERS)

    @property
    def venue(self) -> DataFrame:
        return self(VENUE)

    @property
    def category(self) -> DataFrame:
        return self(CATEGORY)

    @property
    def calendar(self) -> DataFrame:
        return self(CALENDAR)

    @property
    def events(self) -> DataFrame:
        return self(EVENTS)

    @property
    def listing(self) -> DataFrame:
        return self(LISTING)

    @property
    def sales(self) -> DataFrame:
        return self(SALES)

    @property
    def sales_changes(self) -> DataFrame:
        return self(SALES_CHANGES)
