from __future__ import annotations

import os
import tempfile

import pytest

from ctph_spark.session import local_session
from tests.helpers import exhaustive_matches, valid_digests


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="ctph_spark_tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ctph-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_sets(spark, odd_dir):
    return valid_digests(spark, odd_dir, "file_hashes"), valid_digests(spark, odd_dir, "lookup_requests")


@pytest.fixture(scope="session")
def odd_truth(odd_sets):
    corpus, probes = odd_sets
    return exhaustive_matches(corpus, probes)
