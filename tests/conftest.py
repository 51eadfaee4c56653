"""Shared test fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from patentloom import build_session
from tests.corpus import generate_messy_records, write_corpus


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The JVM's optimising JIT compiler is not worth its overhead for thousands of tiny stages.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test. A value of None unsets the key."""
    original_conf = {}

    def set_conf(overrides: dict[str, str | None]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the sample corpus of about 5,000 patents."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample corpus in sf0.01/",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return the path to a small corpus with many ties, gaps, duplicates and missing values."""
    return write_corpus(tmp_path_factory.mktemp("messy"), **generate_messy_records())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a corpus whose extracts have no records."""
    return write_corpus(tmp_path_factory.mktemp("empty"))
