"""Command-line interface: ``python -m starloom <job> <data_dir> [options]``. Job parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.baskets import jobs as baskets
from starloom.plans.exchange import jobs as exchange
from starloom.plans.load import jobs as load
from starloom.plans.maintenance import jobs as maintenance
from starloom.plans.models import jobs as models
from starloom.plans.quality import jobs as quality
from starloom.plans.reports import jobs as reports
from starloom.session import build_session
from starloom.sources.catalog import read_table
from starloom.sources.database import Database
from starloom.sources.parquet_files import write_parquet
from starloom.sources.scratch import scratch_scope
from starloom.streaming import jobs as streams
from starloom.streaming.runner import Pace

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    exchange, load, maintenance, quality, reports, models, baskets, streams
) | {"read_table": read_table}

_OPTION_HELP = {
    "ac_export_dir": "the folder of AC's tables as <name>.csv",
    "aw": "AW's database",
    "by_company": "keep equal ids of different companies apart",
    "categories": "the classes, in the order of their codes",
    "count": "the number of places in each ranking",
    "count_links": "also count the documents that each one links with",
    "database": "the warehouse database",
    "export_dir": "the folder to write the CSV files to",
    "features": "the columns that the model may use",
    "highest_k": "the most clusters to try",
    "k": "the number of clusters",
    "lags": "how many months before the forecast month each feature lies",
    "lowest_k": "the fewest clusters to try",
    "max_small_folders": "how many small folders a partition may keep",
    "min_observations": "leave out categories with fewer observations",
    "min_support": "the least share of the orders that must hold a set",
    "nw": "NW's database",
    "output_dir": "where the job keeps its tables; without it, a new folder for a trial run",
    "percentiles": "the percentiles to estimate",
    "share": "the share of the lines from which a product counts as dominant",
    "stop_after": "the number of stages that the first run commits",
    "tables": "the tables to export",
    "test_months": "the number of months to forecast",
    "tokenizer_dir": "the folder of vocabulary files; without it, the one that TOKENIZER_DIR names",
    "warehouse_dir": "the warehouse whose facts are summarized",
    "year": "report this year only",
    "yearly_totals": "rank by the year's own quantity",
}


def _database_file(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type = param.annotation
    default = param.default
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is Pace:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="divide a backlog into batches of this many files",
        )
        parser.add_argument(
            "--poll-seconds",
            type=float,
            help="keep running, and look for new files this often",
        )
        return

    flag = f"--{param.name.replace('_', '-')}"
    help_text = _OPTION_HELP[param.name]
    if param_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
        return

    kwargs = {"type": param_type}
    if param_type is Database:
        kwargs = {"type": _database_file, "metavar": "FILE"}
        help_text += (
            ", as a JSON file with url and, optionally, properties and connections"
        )
    elif get_origin(param_type) is Sequence:
        kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
    if default not in (None, param.empty):
        help_text += " (default: %(default)s)"
    parser.add_argument(
        flag, **kwargs, default=default, required=default is param.empty, help=help_text
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="starloom", description="Run a Starloom job.")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir",
            help="the folder that the job works on: extracts, a warehouse or a table",
        )
        _, _, *params = inspect.signature(job, eval_str=True).parameters.values()
        for param in params:
            _add_option(subparser, param)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="otherwise print this many rows",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] = JOBS,
) -> None:
    """Run one job, save or print its result, and clean up its scratch space."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, data_dir, confs, save_path, num_rows = (
        options.pop(key) for key in ("job", "data_dir", "conf", "save", "show")
    )
    if "poll_seconds" in options:
        options["pace"] = Pace(
            options.pop("files_per_batch"), options.pop("poll_seconds")
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = spark or build_session(
        f"starloom {name}", dict(conf.split("=", 1) for conf in confs)
    )
    with scratch_scope(spark):
        result_df = jobs[name](spark, data_dir, **options)
        if save_path:
            write_parquet(result_df, save_path)
        else:
            result_df.show(num_rows, truncate=40)
