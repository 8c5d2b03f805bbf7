"""Fixtures for a Spark session and ``data_dir``, a folder of input tables.

Tests that use ``data_dir`` are dataset-independent. They run on the synthetic parliament dataset
unless a ``tables`` marker or the ``--tables`` option selects others: table sets from
``support.made_up``, or folders under the directory set in the TEST_DATA_DIR environment variable.
"""

import os
from pathlib import Path

import pytest

from tests.support.local_spark import start_session
from tests.support.made_up import TABLE_SETS

pytest.register_assert_rewrite("tests.support.compare")


def pytest_addoption(parser):
    parser.addoption("--tables", help="comma-separated table sets to run the tests on")


def pytest_generate_tests(metafunc):
    if "table_set" in metafunc.fixturenames:
        option = metafunc.config.getoption("--tables", None)
        marker = metafunc.definition.get_closest_marker("tables")
        names = (
            option.split(",") if option else marker.args if marker else ["parliament"]
        )
        metafunc.parametrize("table_set", names)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def made_up_dirs(tmp_path_factory) -> dict[str, str]:
    return {
        name: build(tmp_path_factory.mktemp(name)) for name, build in TABLE_SETS.items()
    }


@pytest.fixture
def parliament(made_up_dirs) -> str:
    return made_up_dirs["parliament"]


@pytest.fixture
def data_dir(table_set, made_up_dirs) -> str:
    if table_set in made_up_dirs:
        return made_up_dirs[table_set]
    folder = Path(os.environ["TEST_DATA_DIR"]) / table_set
    if table_set == "odd" and not folder.exists():
        pytest.skip(
            "the optional tables with nulls and repeated rows are not installed"
        )
    return str(folder)
