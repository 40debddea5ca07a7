import os

import pytest

from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import LOW_LIMITS_CONF, new_session
from twinsift.session import local_builder
from twinsift.sources.keyed import KeyedTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        # Use a non-UTC zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = local_builder(cores=8, memory="6g").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tight_spark(spark):
    """A session with low limits, so small tables exercise the code paths for large and skewed data."""
    return new_session(spark, LOW_LIMITS_CONF)


@pytest.fixture(params=["spark", "tight_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lookups(monkeypatch):
    """Record the result of every ``KeyedTable.matching`` call made during the test."""
    results, original = [], KeyedTable.matching
    monkeypatch.setattr(
        KeyedTable,
        "matching",
        lambda *args: results.append(original(*args)) or results[-1],
    )
    return results


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
