from __future__ import annotations

import os

import pytest

from rekindle import compute_features
from rekindle.queries import schedule
from rekindle.session import CHECKPOINT_DIR_KEY, build_session
from rekindle.sources.location import Location
from tests.builders import TableBuilder
from tests.rough_data import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the source tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    return write_dirty_copy(f"{data_root}/sf0.01", tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def _built_features() -> dict:
    return {}


@pytest.fixture
def shared_features(monkeypatch, _built_features) -> None:
    """Cache each set of feature tables so it is computed once across all queries under test."""

    def compute_features_cached(sources, run_dates):
        cache_key = (sources["member_status"].inputFiles()[0], tuple(run_dates))
        if cache_key not in _built_features:
            _built_features[cache_key] = compute_features(sources, run_dates)
        return _built_features[cache_key]

    monkeypatch.setattr(schedule, "compute_features", compute_features_cached)


@pytest.fixture(scope="session")
def make(spark) -> TableBuilder:
    return TableBuilder(spark)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
