"""Hadoop FileSystem helpers for any storage Spark supports. PySpark has no API for these."""

from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.exists(path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted entry names from a single listing, or an empty list for a missing directory."""
    filesystem, path = _get_fs_and_path(spark, folder)
    if not filesystem.exists(path):
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(path)
    )
    # Concatenate in the JVM to avoid one Py4J call per element.
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(entry.rsplit("/", 1)[1] for entry in listing.splitlines())


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    filesystem, path = _get_fs_and_path(spark, location)
    filesystem.create(path, False).close()


def touch_file(spark: SparkSession, location: str) -> None:
    """Create an empty file, overwriting any existing one."""
    filesystem, path = _get_fs_and_path(spark, location)
    filesystem.create(path, True).close()


def move(spark: SparkSession, folder: str, new_name: str) -> None:
    """Rename a directory to an unused path, tolerating an identical concurrent rename."""
    filesystem, path = _get_fs_and_path(spark, folder)
    cause = None
    try:
        if filesystem.rename(path, _get_fs_and_path(spark, new_name)[1]):
            return
    except Py4JJavaError as error:
        cause = error
    if not exists(spark, new_name):
        raise OSError(f"could not rename {folder} to {new_name}") from cause


def delete_new_path(spark: SparkSession, location: str) -> None:
    """Recursively delete a randomly named path that the caller has just created."""
    filesystem, path = _get_fs_and_path(spark, location)
    filesystem.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path, for use outside Spark."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def input_bytes(rows: DataFrame, max_files: int) -> float:
    """Return the total input file size of ``rows``, or infinity beyond ``max_files`` files."""
    spark = rows.sparkSession
    uris = rows._jdf.inputFiles()
    if len(uris) > max_files:
        return float("inf")
    fs_paths = (
        _get_fs_and_path(spark, _get_jvm_class(spark, "java.net.URI")(uri))
        for uri in uris
    )
    return sum(filesystem.getFileStatus(path).getLen() for filesystem, path in fs_paths)


@lru_cache(maxsize=64)
def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, location):
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
