import inspect
import json

import pytest

from starloom import cli
from starloom.sources.warehouse import Warehouse


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_job_has_help(capsys, name):
    assert next(iter(inspect.signature(cli.JOBS[name]).parameters)) == "spark"
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and "data_dir" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, awkward_dir, output_dir):
    options = ["--count", "2", "--year", "2011", "--by-company", "--save", output_dir]
    cli.main(["top_products_by_year", awkward_dir, *options], spark)
    assert sorted(
        spark.read.parquet(output_dir).select("order_year", "position").collect()
    ) == [(2011, 1), (2011, 2)]


def test_read_table_prints_streaming_output(spark, capsys, awkward_dir, output_dir):
    cli.main(
        [
            "stream_date_dimension",
            awkward_dir,
            "--output-dir",
            output_dir,
            "--files-per-batch",
            "1",
        ],
        spark,
    )
    capsys.readouterr()
    cli.main(
        ["read_table", Warehouse(spark, output_dir).date_table.path, "--show", "100"],
        spark,
    )
    assert "2011-12-30" in capsys.readouterr().out
