"""Shared SparkSession and dataset fixtures."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest

from tests.by_hand import World
from tests.odd_tables import write_edge_case_tables
from topicloom.operators.distribution import MAX_BROADCAST_BYTES_KEY
from topicloom.session import build_session

EDGE_CASE_DATASET = "odd_rows"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the queries on this folder of TEST_DATA_DIR instead of the odd rows that the tests build",
    )


def pytest_generate_tests(metafunc):
    if "world" in metafunc.fixturenames:
        metafunc.parametrize(
            "world",
            metafunc.config.getoption("tables", None) or [EDGE_CASE_DATASET],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark():
    # All tests share one JVM that retains recent query plans, so the default heap leaves little headroom.
    os.environ.setdefault("PYSPARK_SUBMIT_ARGS", "--driver-memory 4g pyspark-shell")
    session = build_session(local_cores=4)
    session.sparkContext.setLogLevel("OFF")
    # Use a non-UTC zone to verify that results do not depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_fits(settings):
    """Disable broadcasting to simulate lookup tables that exceed the broadcast threshold."""
    settings({MAX_BROADCAST_BYTES_KEY: 0, "spark.sql.autoBroadcastJoinThreshold": -1})


@cache
def _load_dataset(name: str) -> World:
    return World(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> World:
    """Small edge-case dataset with nulls, duplicates, ties and malformed files."""
    return World(write_edge_case_tables(tmp_path_factory.mktemp(EDGE_CASE_DATASET)))


@pytest.fixture(scope="session")
def small() -> World:
    return _load_dataset("sf0.001")


@pytest.fixture(scope="session")
def learnable() -> World:
    """Dataset with enough articles and examples for model training."""
    return _load_dataset("sf0.01")


@pytest.fixture
def world(request, odd) -> World:
    return odd if request.param == EDGE_CASE_DATASET else _load_dataset(request.param)
