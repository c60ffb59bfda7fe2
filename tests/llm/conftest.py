import os

import pytest


@pytest.fixture(scope="session")
def small_corpus():
    """Data directory with 200 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_corpus():
    """Data directory with 10,000 documents, enough to evaluate a classifier."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
