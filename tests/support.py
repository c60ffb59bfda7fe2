"""Helpers for writing small tables and comparing results."""

import io
import itertools
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.sources import files
from starloom.sources.inputs import create_literal_df

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def write_part_file(data_dir, table_name, rows, part=0):
    """Write one Parquet part file to ``table_name``. Rows are dicts; omitted columns are null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(schemas.INPUTS[table_name])
    )
    pq.write_table(table, table_dir / f"part-{part}.parquet")


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir``. Tables that are not specified are written empty."""
    assert set(tables) <= set(schemas.INPUTS)
    for table_name in schemas.INPUTS:
        write_part_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def create_df(spark, rows, schema_ddl):
    """Create a small DataFrame from tuples and a DDL schema. Unlike ``createDataFrame``, this starts no Python workers."""
    return create_literal_df(spark, list(rows), StructType.fromDDL(schema_ddl))


def make_order_lines(*lines):
    """Build fact rows with sequential keys. Omitted fields default to one unit of product 1 at a price of 10."""
    defaults = {
        "source": "AW",
        "product_productid": 1,
        "product_sk": 1,
        "product_quantity": 1,
        "product_listprice": 10,
        "order_date": date(2020, 1, 15),
        "customer_id": "1",
        "customer_sk": 1,
        "employee_employeeid": 1,
        "employee_sk": 1,
    }
    return [
        {**defaults, "order_details_sk": key, "order_id": key, **line}
        for key, line in enumerate(lines, start=1)
    ]


def make_product_rows(*products):
    """Build product rows with surrogate keys and IDs numbered from 1, unless overridden."""
    defaults = {
        "product_source": "AW",
        "product_standardcost": 0,
        "product_quantity": 0,
    }
    return [
        {**defaults, "product_sk": key, "product_productid": key, **row}
        for key, row in enumerate(products, start=1)
    ]


def run_sql(statement, data_dir):
    """Run a query in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in schemas.INPUTS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def _sort_key(row):
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def collect_sorted_rows(table):
    """Collect the rows of a DataFrame or Arrow table as tuples, in a deterministic order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = collect_sorted_rows(actual)
    expected = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(result_df, statement, data_dir):
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def get_physical_plan(df):
    """Return the formatted physical plan of a DataFrame as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def recording_stages(spark):
    """Yield a list that is populated on exit with the metrics of every stage run inside the block."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    stages = []
    first_job_id = context.dagScheduler().numTotalJobs()
    yield stages
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    status_store = context.statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session the status store evicts skipped stages first, even recent ones.
    # They did no work, so they may be missing, but all other stages must be present.
    stages += [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    assert len(stage_ids) - len(stages) <= sum(
        status_store.job(job_id).numSkippedStages() for job_id in job_ids
    )


@contextmanager
def counting_rows(spark):
    """Yield a counter that is populated on exit with the rows ``read`` from and ``written`` to files in the block."""
    counts = Counter()
    with recording_stages(spark) as stages:
        yield counts
    for stage in stages:
        counts.update(read=stage.inputRecords(), written=stage.outputRecords())


class SimulatedStop(Exception):
    pass


@contextmanager
def stop_after_commits(count):
    """Allow ``count`` commits inside the block, then fail each later one after its data files are written."""
    create_text = files.create_text
    attempts = itertools.count()

    def create_text_or_fail(*args):
        if next(attempts) >= count:
            raise SimulatedStop
        create_text(*args)

    with mock.patch.object(files, "create_text", create_text_or_fail):
        yield


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
