"""The command line of the corpus jobs: ``python -m starloom.llm <job> <data_dir> [options]``."""

from starloom import cli
from starloom.llm import jobs

cli.main(jobs=cli.discover_jobs(jobs))
