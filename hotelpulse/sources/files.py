"""File-system questions jobs ask about their own folders: does it exist, is it a file, what is inside.

Answered through the Hadoop FileSystem of the session, so the same calls work
on local disk, HDFS and object stores.  Jobs never delete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.isFile(hpath))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def parent_and_name(path: str) -> tuple[str, str]:
    stripped = path.rstrip("/")
    head, _, name = stripped.rpartition("/")
    return head or "/", name


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole under its name, and fail if the name is taken."""
    fs, hpath = _fs(spark, path)
    _, unfinished = _fs(spark, f"{path}.{uuid.uuid4().hex}.unfinished")
    stream = fs.create(unfinished, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hpath) or not fs.rename(unfinished, hpath):
        raise FileExistsError(path)
