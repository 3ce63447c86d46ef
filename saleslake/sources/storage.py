"""Small file-system questions the table writers must ask before writing.

Spark answers them through the Hadoop ``FileSystem`` of the session, so the
same code works for local folders, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def location_exists(spark: SparkSession, location: str) -> bool:
    fs, path = _fs_and_path(spark, location)
    return bool(fs.exists(path))


def location_has_files(spark: SparkSession, location: str) -> bool:
    """True when ``location`` holds at least one visible file, at any depth.

    Names starting with ``_`` or ``.`` (commit markers, checksums) are
    ignored, as Spark's own readers ignore them.
    """
    fs, path = _fs_and_path(spark, location)
    if not fs.exists(path):
        return False
    files = fs.listFiles(path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def child_folders(spark: SparkSession, location: str) -> list[str]:
    """Names of the direct sub-folders of ``location`` (empty if missing)."""
    fs, path = _fs_and_path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())


def child_names(spark: SparkSession, location: str) -> list[str]:
    """Names of the direct entries (files and folders) of ``location``."""
    fs, path = _fs_and_path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path))


def remove_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder with all it holds; only for folders that the caller made in this run."""
    fs, path = _fs_and_path(spark, location)
    fs.delete(path, True)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; ``target`` must not exist yet."""
    fs, path = _fs_and_path(spark, source)
    goal = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(goal) or not fs.rename(path, goal):
        raise OSError(f"could not move {source} to {target}")


def qualify(spark: SparkSession, location: str) -> str:
    """Fully qualified form of a location (adds the scheme, resolves ``..``)."""
    fs, path = _fs_and_path(spark, location)
    return str(fs.makeQualified(path))


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file so that readers see all of it or none of it.

    The text goes to a hidden temporary name first and is renamed into place.
    """
    fs, path = _fs_and_path(spark, location)
    jvm = spark.sparkContext._jvm
    hidden = jvm.org.apache.hadoop.fs.Path(path.getParent(), "_tmp." + path.getName())
    out = fs.create(hidden, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(hidden, path):
        raise OSError(f"could not commit {location}")


def read_text(spark: SparkSession, location: str) -> str | None:
    """Contents of one small text file, or None if there is none."""
    fs, path = _fs_and_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def read_texts(spark: SparkSession, location: str, suffix: str = "") -> dict[str, str]:
    """Contents of the visible files directly in ``location`` ending in ``suffix``, by name."""
    fs, path = _fs_and_path(spark, location)
    if not fs.exists(path):
        return {}
    out = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() or name.startswith(("_", ".")) or not name.endswith(suffix):
            continue
        out[name] = read_text(spark, str(status.getPath()))
    return out
