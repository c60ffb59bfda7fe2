from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from starloom.concurrency import map_concurrently
from starloom.sources.published import publish
from starloom.sources.scratch import materialize, scratch_scope, get_scratch_root


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    assert get_first_input_file(materialize(spark.range(3), "numbers")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def make_session_without_shared_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_only_local_session_falls_back_to_temp_dir():
    local_session = make_session_without_shared_dir("local[8]")
    get_scratch_root(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_session_without_shared_dir("yarn"))


def test_scratch_scope_deletes_only_its_own_scratch_tables(spark):
    preexisting_path = get_first_input_file(materialize(spark.range(3), "earlier"))
    with scratch_scope(spark):
        scoped_paths = map_concurrently(
            spark,
            lambda name: get_first_input_file(materialize(spark.range(3), name)),
            ["first", "second"],
        )
        published_path = get_first_input_file(publish(spark.range(3), None, "result"))
        assert all(path.exists() for path in scoped_paths.values())
    assert not any(path.exists() for path in scoped_paths.values())
    assert preexisting_path.exists() and published_path.exists()
