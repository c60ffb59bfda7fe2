"""Parquet tables with atomic commits.

An interrupted plain Parquet append or overwrite leaves the table corrupt. Here Spark writes every change to
a new directory, and the change becomes visible once a small commit file lists that directory::

    <table>/write_id=<random>/[<partition>=<value>/]part-*.parquet
    <table>/_commits/<number>.json

Files are never modified or deleted, so a DataFrame from :meth:`StoredTable.read` is an immutable snapshot.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.sources import files
from starloom.sources.inputs import create_literal_df
from starloom.sources.parquet_files import write_parquet

_SMALL_FOLDER_BYTES = 2**30
# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    layout: dict[str, Any] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    batches: dict[str, Any] = field(default_factory=dict)
    highest_key: int | None = None


class Batch(NamedTuple):
    """Micro-batch ``number`` of a ``stream``. ``lineage`` identifies the checkpoint that assigned the number."""

    stream: str
    number: int
    lineage: str = ""


class CheckpointLostError(RuntimeError):
    """A stream restarted without its original checkpoint and would reprocess input already committed to its tables."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed to a table after this job took its snapshot. The job is safe to retry."""


class StoredTable:
    """A transactional table at ``path``, optionally partitioned by the columns ``partition_by``.

    An instance sees the snapshot taken on first use, plus its own commits. Concurrency control is optimistic: if
    another job commits in between, the next write fails, which prevents lost updates and duplicate surrogate keys.

    A write may specify its source ``batch``. Each stream's latest batch is committed atomically with the data, so
    after a restart :meth:`has_batch` reliably reports whether a batch must be reapplied. The high-water mark of the
    ``surrogate_key`` column is committed too, so new keys can be assigned without scanning the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        surrogate_key: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.surrogate_key = surrogate_key

    @property
    def layout(self) -> dict[str, Any]:
        """The constructor arguments, besides path and schema, needed to reopen the table."""
        return {"partition_by": self.partition_by, "surrogate_key": self.surrogate_key}

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state.number

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version > 0

    def has_batch(self, batch: Batch) -> bool:
        """Return whether ``batch`` is committed. Raise ``CheckpointLostError`` if the stream's checkpoint changed."""
        last_batch_number, lineage = self._state.batches.get(
            batch.stream, (-1, batch.lineage)
        )
        if lineage != batch.lineage:
            raise CheckpointLostError(
                f"{self.path} was filled by the stream {batch.stream} under another record of progress. "
                "Restore the folder _progress that belongs to these tables, or start in a new output folder."
            )
        return batch.number <= last_batch_number

    def next_key(self) -> int:
        """Return the next surrogate key after the high-water mark, or 1 if no key has been stored."""
        highest_key = self._state.highest_key
        return 1 if highest_key is None else highest_key + 1

    def read(self) -> DataFrame:
        """Read the committed rows. Return an empty DataFrame if the table does not exist."""
        return self._read(self._state.folders)

    def read_with_folders(self) -> DataFrame:
        """Read the committed rows with a ``folder`` column holding each row's directory, for :meth:`rewrite`."""
        path_segments = [
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name in ("write_id", *self.partition_by)
        ]
        return self._scan(self._state.folders).select(
            *self.schema.names, F.concat_ws("/", *path_segments).alias("folder")
        )

    def append(
        self, df: DataFrame, batch: Batch | None = None, highest_key: int | None = None
    ) -> DataFrame:
        """Append ``df`` and return the written rows. Pass an upper bound as ``highest_key`` to avoid scanning them."""
        return self._commit(self._state.folders, self._write(df), batch, highest_key)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._commit([], self._write(df), batch)

    def rewrite(
        self,
        folders: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> DataFrame:
        """Replace the rows in ``folders`` with the result of ``transform``. All other files are left untouched."""
        retained_folders = [
            folder for folder in self._state.folders if folder not in folders
        ]
        return self._commit(
            retained_folders, self._write(transform(self._read(sorted(folders)))), batch
        )

    def compact(self, max_small_folders: int) -> None:
        """Merge the small directories of each partition that exceeds ``max_small_folders``, skipping large ones."""
        folders = self._state.folders
        small_folders = [
            folder
            for folder in folders
            if files.size(self.spark, f"{self.path}/{folder}") < _SMALL_FOLDER_BYTES
        ]
        counts_by_partition = Counter(map(_parse_partition, small_folders))
        to_compact = {
            folder
            for folder in small_folders
            if counts_by_partition[_parse_partition(folder)] > max_small_folders
        }
        if to_compact:
            self.rewrite(to_compact, lambda df: df)

    def superseded_folders(self) -> list[str]:
        """List directories from replaced or uncommitted writes. They can be purged while no job is using the table."""
        write_dirs = [
            name
            for name in files.list_folders(self.spark, self.path)
            if name.startswith("write_id=")
        ]
        all_folders = {
            folder
            for write_dir in write_dirs
            for folder in self._folders_of_write(write_dir)
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(all_folders - set(self._state.folders))
        ]

    def _write(self, df: DataFrame) -> list[str]:
        missing_columns = set(self.schema.names) - set(df.columns)
        if missing_columns:
            raise ValueError(
                f"Rows for {self.path} lack the columns {sorted(missing_columns)}."
            )
        write_dir = f"write_id={uuid.uuid4().hex}"
        write_parquet(df.to(self.schema), f"{self.path}/{write_dir}", self.partition_by)
        return self._folders_of_write(write_dir)

    def _folders_of_write(self, write_dir: str) -> list[str]:
        folders = [write_dir]
        for _ in self.partition_by:
            subfolders = {
                folder: files.list_folders(self.spark, f"{self.path}/{folder}")
                for folder in folders
            }
            folders = [
                f"{folder}/{partition}"
                for folder in folders
                for partition in subfolders[folder]
            ]
        return folders

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = schemas.extend(self.schema, write_id=schemas.TEXT)
        if not folders:
            return create_literal_df(self.spark, [], schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders).to(self.schema)

    @cached_property
    def _state(self) -> _Commit:
        return _find_latest_commit(self.spark, self.path)

    def _commit(
        self,
        retained_folders: list[str],
        new_folders: list[str],
        batch: Batch | None = None,
        highest_key: int | None = None,
    ) -> DataFrame:
        base = self._state
        written_df = self._read(new_folders)
        if self.surrogate_key is not None and highest_key is None:
            highest_key = written_df.agg(F.max(self.surrogate_key)).first()[0]
        highest_key = max(
            (key for key in (base.highest_key, highest_key) if key is not None),
            default=None,
        )
        batches = base.batches | (
            {batch.stream: [batch.number, batch.lineage]} if batch else {}
        )
        commit = _Commit(
            base.number + 1,
            self.schema.jsonValue(),
            self.layout,
            retained_folders + new_folders,
            batches,
            highest_key,
        )
        try:
            files.create_text(
                self.spark,
                _commit_file_path(self.path, commit.number),
                json.dumps(asdict(commit)),
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another job has changed {self.path}."
            ) from error
        self._state = commit
        return written_df


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _commit_file_path(path: str, version: int) -> str:
    return f"{path}/_commits/{version:08d}.json"


def _find_latest_commit(spark: SparkSession, path: str) -> _Commit:
    """Find the latest commit by exponential search, since streams produce very long commit logs."""
    version, step = 0, 1
    while step:
        if files.exists(spark, _commit_file_path(path, version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return (
        _Commit(**json.loads(files.read_text(spark, _commit_file_path(path, version))))
        if version
        else _Commit()
    )


def read_table_definition(
    spark: SparkSession, path: str
) -> tuple[StructType, dict[str, Any]] | None:
    """Return the schema and :attr:`StoredTable.layout` of the table at ``path``, or None if it does not exist."""
    commit = _find_latest_commit(spark, path)
    return (
        (StructType.fromJson(commit.schema), commit.layout) if commit.number else None
    )
