"""Path and file utilities for any Hadoop-compatible file system."""

import uuid
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob pattern matches at least one file or directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def require_input_exists(spark: SparkSession, path: str | None) -> None:
    """Raise if the input path is not provided or does not exist."""
    if not path:
        raise ValueError("an input path is required")
    if not exists(spark, path):
        raise FileNotFoundError(f"the input {path} does not exist")


def require_disjoint_paths(spark: SparkSession, *paths: str | None) -> None:
    """Raise if any two paths are equal or nested, since writing one could destroy the other."""
    qualified_paths = sorted(
        f"{_qualify_path(spark, path).rstrip('/')}/" for path in paths if path
    )
    for parent, child in pairwise(qualified_paths):
        if child.startswith(parent):
            raise ValueError(f"the paths {parent} and {child} overlap")


def list_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted names matching a glob in ``directory``, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory, raising ``ValueError`` on a checksum mismatch."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            raise ValueError(f"{path} is damaged") from error
        raise
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()
