"""File operations missing from the DataFrame API, for any Hadoop file system configured on the cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(path))
        if fs.isDirectory(path)
        else []
    )


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    fs, path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(path) or ())


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def read_small_file(spark: SparkSession, location: str) -> str:
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_small_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a file atomically by writing a hidden temporary file and renaming it."""
    fs, path = _get_fs_and_path(spark, location)
    _, temp_path = _get_fs_and_path(
        spark, f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits. The folder must not already exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder before exit, but only if ``make_temporary_folder`` created it in this application."""
    fs, path = _get_fs_and_path(spark, folder)
    if fs.cancelDeleteOnExit(path):
        remove_folder(spark, folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created in this run."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.delete(path, True)
