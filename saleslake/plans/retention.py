"""Removing stored table versions that nothing reads any more.

Every write leaves the version before it on disk.  A version is in use while a
catalog entry points to it, while a single partition of some table still lies
in it (a partial refresh keeps untouched partitions where they are), or while
the record of a lake run names it, because that run may be resumed from it.

Only folders that the given lake object has written itself are deleted.
Versions from earlier runs are reported, for whoever keeps the storage.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from saleslake.plans.lake import recorded_folders
from saleslake.sources import storage
from saleslake.sources.lake import BRONZE, GOLD, SILVER, VERSION_TIME, Lake

KEPT_FOR = _dt.timedelta(days=365)


@dataclass(frozen=True)
class Version:
    """One stored version of a table."""

    folder: str
    written: _dt.datetime
    referenced: bool
    removed: bool = False


def used_folders(lake: Lake) -> set[str]:
    """Folders that catalog entries, their partitions and run records name."""
    names = [t.name for t in lake.spark.catalog.listTables(lake.database) if not t.isTemporary]
    found = set(recorded_folders(lake))
    for name in names:
        found |= {lake.table_location(name), *lake.partition_folders(name).values()}
    return {storage.qualify(lake.spark, folder) for folder in found if folder}


def stored_versions(lake: Lake, tables: set[str] | None = None) -> list[Version]:
    """Every version folder of the lake, or of the table folders named, oldest first."""
    used, found = used_folders(lake), []
    for layer in (BRONZE, SILVER, GOLD):
        for table in storage.child_folders(lake.spark, f"{lake.root}/{layer}"):
            if tables is not None and table not in tables:
                continue
            for name in storage.child_folders(lake.spark, lake.location(layer, table)):
                try:
                    written = _dt.datetime.strptime(name[1:].split("-")[0], VERSION_TIME)
                except ValueError:
                    continue  # not a version
                folder = storage.qualify(lake.spark, f"{lake.location(layer, table)}/{name}")
                referenced = any(f == folder or f.startswith(f"{folder}/") for f in used)
                found.append(Version(folder, written, referenced))
    return sorted(found, key=lambda v: (v.written, v.folder))


def _remove(lake: Lake, folder: str) -> bool:
    """Delete a folder if it is, or lies in, a version that ``lake`` wrote."""
    own = [storage.qualify(lake.spark, written) for written in lake.written]
    if not any(folder == w or folder.startswith(f"{w}/") for w in own):
        return False
    storage.remove_folder(lake.spark, folder)
    return True


def remove_old_versions(lake: Lake, now: _dt.datetime, kept_for: _dt.timedelta = KEPT_FOR) -> list[Version]:
    """Delete unused versions written more than ``kept_for`` before ``now``; returns all versions there were.

    An old unused version that stays (``removed`` is false) was written by an
    earlier run.  Running again removes nothing more.
    """
    return [
        Version(v.folder, v.written, v.referenced, not v.referenced and now - v.written > kept_for and _remove(lake, v.folder))
        for v in stored_versions(lake)
    ]


def remove_replaced(lake: Lake, tables: set[str]) -> list[str]:
    """Delete everything that the versions of some table folders hold besides the current data, however new.

    Of a version that still lends partitions, the others go.  Returns the
    folders that an earlier run wrote and that therefore stay.
    """
    used, left = used_folders(lake), []

    def clear(folder: str) -> None:
        if folder in used and not any(f.startswith(f"{folder}/") for f in used):
            return
        if any(f.startswith(f"{folder}/") for f in used):
            for child in storage.child_folders(lake.spark, folder):
                clear(f"{folder}/{child}")
        elif not _remove(lake, folder):
            left.append(folder)

    for version in stored_versions(lake, tables):
        clear(version.folder)
    return left
