"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory tree at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


@contextmanager
def superseding(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for a directory that replaces ``path`` only if the block succeeds.

    Readers never see a partial write or a mix of two versions. The previous version is archived in the sibling
    directory ``_editions``, which Parquet readers ignore because of its leading underscore.
    """
    parent, _, name = path.rpartition("/")
    version_prefix = f"{parent}/_editions/{name}-{uuid.uuid4().hex}"
    yield f"{version_prefix}.draft"
    if exists(spark, path):
        _rename(spark, path, f"{version_prefix}.superseded")
    _rename(spark, f"{version_prefix}.draft", path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raise ``FileExistsError`` if it already exists."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, hadoop_path = resolve_hadoop_path(spark, staging_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    _rename(spark, staging_path, path)


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, target = resolve_hadoop_path(spark, new_path)
    if file_system.exists(target) or not file_system.rename(
        resolve_hadoop_path(spark, path)[1], target
    ):
        raise FileExistsError(new_path)
