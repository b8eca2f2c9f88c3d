"""Lightweight metadata operations on Spark's configured file system (HDFS, object store or local)."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI so every process resolves it to the same path."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, path = _resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file rather than a folder."""
    fs, path = _resolve_path(spark, location)
    return fs.getFileStatus(path).isFile()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    fs, path = _resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file. An existing file is never overwritten."""
    fs, path = _resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another job")


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if it does not exist and return its fully qualified path."""
    fs, path = _resolve_path(spark, folder)
    fs.mkdirs(path)
    return qualify_path(spark, folder)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subfolder of ``parent`` and mark it for deletion on application exit."""
    folder = f"{parent.rstrip('/')}/blotter-{uuid4().hex}"
    fs, path = _resolve_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def folder_for_block(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named subfolder of ``parent`` and delete it when the context exits."""
    folder = f"{parent.rstrip('/')}/block-{uuid4().hex}"
    fs, path = _resolve_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)
