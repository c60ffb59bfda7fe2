"""Corpus readers and helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import estimate_size_bytes
from starloom.sources import files
from starloom.sources.inputs import input_path
from starloom.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["row_id", "row_version"]

_MAX_ID = 2**63 - 1
_SURROGATE_ID_BITS = 48
_MIN_TASK_BYTES = 256 * 1024
_BYTES_PER_DIGEST_FILE = 2 * 1024 * 1024
_MAX_TASK_BYTES = 32 * 1024 * 1024
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has too few files to keep all cores busy."""
    path = input_path(data_dir, "documents")
    docs = spark.read.schema(DOCUMENTS_SCHEMA).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= num_cores:
        return docs
    size_bytes = files.size(spark, path)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        docs.repartition(num_partitions, "doc_id")
        if num_partitions > 1 and size_bytes < num_cores * _MAX_TASK_BYTES
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, which covers a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(input_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table of evaluation items that must be excluded from training."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(
        input_path(data_dir, "benchmark")
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def row_key() -> list[Column]:
    """Return the non-null :data:`ROW_KEY` columns, used to join per-document results back to their source rows.

    The key sorts by ``doc_id``, nulls last, and distinguishes rows with the same id but different text. Any number of
    rows may have a null id, so these get a surrogate id at the top of the range from a second hash, for 80 bits in total.
    """
    surrogate_id = F.lit(_MAX_ID) - F.shiftrightunsigned(
        F.xxhash64(text_or_empty()), 64 - _SURROGATE_ID_BITS
    )
    row_id = F.coalesce(F.col("doc_id").cast("bigint"), surrogate_id)
    return [row_id.alias("row_id"), F.hash(text_or_empty()).alias("row_version")]


def held_out(num_folds: int) -> Column:
    """Return whether a row is in the holdout fold excluded from training. Rows with a null ``doc_id`` are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions the optimizer cannot inline into downstream lambdas or filters.

    If inlined into a lambda, an expression over the full text would be re-evaluated for every word.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return the estimated size of ``df`` divided by ``bytes_per_task``, rounded down, with a minimum of one task."""
    return min(max(estimate_size_bytes(df) // bytes_per_task, 1), 2**31 - 1)


def materialize_to_scratch(
    df: DataFrame, purpose: str, digest_of: DataFrame | None = None
) -> DataFrame:
    """Write ``df`` to the shared scratch directory and let Spark clean up the upstream shuffle files.

    If ``df`` summarizes the table ``digest_of``, it is coalesced to a file count based on that table's size or the
    number of cores, whichever is larger. The session's shuffle partition count is tuned for the full corpus and would
    produce many small files.
    """
    if digest_of is not None:
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        df = df.coalesce(
            max(estimate_task_count(digest_of, _BYTES_PER_DIGEST_FILE), num_cores)
        )
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def exclude_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_df`` on :data:`ROW_KEY`, keeping all columns of ``docs``."""
    keyed_df = docs.select(*row_key(), F.struct("*").alias("row"))
    return keyed_df.join(excluded_df.select(*ROW_KEY), ROW_KEY, "left_anti").select(
        "row.*"
    )


def places(count: Column) -> Column:
    """Return the index array ``0, 1, ..., count - 1``, which is empty unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )
