"""Helpers for small files on any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)
