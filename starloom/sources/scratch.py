"""Scratch space in the folder that the cluster shares through ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom.sources import files
from starloom.sources.parquet_files import write_parquet

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar(
    "scratch_tables_made_in_scope"
)


def is_local_session(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where tasks run as threads in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. Only local mode may fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_session(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/starloom-{label}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path for an ad hoc run."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    _scoped_scratch_paths.get([]).append(path)
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that :func:`materialize` created inside the block.

    DataFrames that read those tables must not be used afterwards.
    """
    created_paths: list[str] = []
    token = _scoped_scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in created_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
