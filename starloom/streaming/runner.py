"""Read a table as a stream and write it to a sink."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starloom import schemas
from starloom.sources import files
from starloom.sources.inputs import input_path
from starloom.sources.scratch import resolve_output_dir, scratch_scope
from starloom.sources.stored_table import Batch, CheckpointLostError

_log = logging.getLogger(__name__)


class Pace(NamedTuple):
    """Trigger settings for a streaming query.

    Without ``poll_seconds`` the job processes the available data and stops, which suits scheduled runs; with it, the
    job keeps running. ``files_per_batch`` splits a backlog into multiple micro-batches.
    """

    files_per_batch: int | None = None
    poll_seconds: float | None = None


class StreamJob:
    """A named streaming job that reads tables from ``data_dir`` and writes tables to ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        pace: Pace,
    ) -> None:
        self.spark = spark
        self.folder = resolve_output_dir(spark, output_dir)
        self._name = name
        self._data_dir = data_dir
        self._pace = pace
        self._progress = f"{self.folder}/_progress/{name}"

    def read(self, table_name: str) -> DataFrame:
        """Read a table as a stream, using its declared schema."""
        reader = self.spark.readStream.schema(schemas.INPUTS[table_name])
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        # By default Spark skips files over a week older than the newest one, even if they have only just arrived.
        reader = reader.option("maxFileAge", "36500d")
        # A streaming source path must be a directory or a glob; this glob also matches a single-file table.
        return reader.parquet(input_path(self._data_dir, f"{{{table_name}}}"))

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, Batch], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its identifier. A restart may replay the last batch.

        Spark cannot prune the columns of a micro-batch, so select the required columns on the stream.
        """

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            # Spark assigns each new checkpoint a random query id and numbers its batches from 0.
            query_id = json.loads(
                files.read_text(self.spark, f"{self._progress}/metadata")
            )["id"]
            with scratch_scope(self.spark):
                process_batch(batch_df, Batch(self._name, batch_id, query_id))
            _log.info("Stream %s has applied batch %d.", self._name, batch_id)

        self._run(stream_df.writeStream.foreachBatch(process_in_scratch_scope))

    def append_to(self, stream_df: DataFrame, table_name: str) -> DataFrame:
        """Append a stream to a plain Parquet directory using Spark's exactly-once file sink, and return the table."""
        path = f"{self.folder}/{table_name}"
        if files.exists(self.spark, path) and not files.exists(
            self.spark, self._progress
        ):
            raise CheckpointLostError(
                f"{path} exists, but {self._progress} does not. Restore it, or use a new folder."
            )
        self._run(stream_df.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(stream_df.schema.toNullable()).parquet(path)

    def _run(self, writer: DataStreamWriter) -> None:
        if self._pace.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self._pace.poll_seconds} seconds")
        query = writer.option("checkpointLocation", self._progress).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
