"""Row-level validation that flags invalid rows so a job can quarantine them and continue."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import is_missing


class ColumnCheck(NamedTuple):
    """A check that column ``raw`` parsed to a non-null value in column ``typed``, unless it is optional and missing."""

    raw: str
    typed: str
    required: bool = False

    def fault(self) -> Column:
        """Return an error struct of ``bad_column``, ``reason`` and ``bad_value``; null where the check passes."""
        raw_text = F.col(self.raw).cast("string")
        missing = is_missing(raw_text)
        failed = (
            F.isnull(self.typed) if self.required else F.isnull(self.typed) & ~missing
        )
        reason = F.when(missing, "missing").otherwise("unreadable")
        return F.when(failed, _error_struct(self.raw, reason, raw_text))


def _error_struct(column: str, reason: Column, value: Column) -> Column:
    return F.struct(
        F.lit(column).alias("bad_column"),
        reason.alias("reason"),
        value.alias("bad_value"),
    )


def _to_json_if_invalid(columns: Sequence[str]) -> Column:
    return F.when(
        F.isnotnull("fault"),
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}),
    )


def validate(
    df: DataFrame, checks: Sequence[ColumnCheck], original: Sequence[str]
) -> DataFrame:
    """Add ``fault`` (the first failing check's error) and ``original`` (an invalid row's listed columns as JSON)."""
    flagged_df = df.withColumn(
        "fault", F.coalesce(*(check.fault() for check in checks))
    )
    return flagged_df.withColumn("original", _to_json_if_invalid(original))


def validate_lengths(
    validated_df: DataFrame, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Additionally flag rows as ``too_long`` where a string exceeds its maximum length in UTF-16 code units."""
    length_errors = [
        F.when(
            F.length(F.encode(name, "UTF-16BE")) / 2 > max_length,
            _error_struct(name, F.lit("too_long"), F.col(name)),
        )
        for name, max_length in max_lengths.items()
    ]
    data_columns = validated_df.drop("fault", "original").columns
    flagged_df = validated_df.withColumn("fault", F.coalesce("fault", *length_errors))
    return flagged_df.withColumn(
        "original", F.coalesce("original", _to_json_if_invalid(data_columns))
    )


def mark_all_valid(df: DataFrame) -> DataFrame:
    """Add null ``fault`` and ``original`` columns so rows that need no checks match the schema of :func:`validate`."""
    null_error = F.lit(None).cast(
        "struct<bad_column: string, reason: string, bad_value: string>"
    )
    return df.withColumns({"fault": null_error, "original": F.lit(None).cast("string")})


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the validation columns."""
    return df.filter("fault IS NULL").drop("fault", "original")


def rejected(df: DataFrame) -> DataFrame:
    """Return the invalid rows, with ``fault`` flattened into ``bad_column``, ``reason`` and ``bad_value``."""
    return df.filter("fault.reason IS NOT NULL").select("*", "fault.*").drop("fault")
