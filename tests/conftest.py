"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.builders import write_inputs
from tests.expected import ExpectedTables
from wardlake.plans.origins import ParquetSource
from wardlake.plans.run import Run
from wardlake.plans.settings import Settings
from wardlake.queries.common import DEFAULT_SETTINGS
from wardlake.session import build_session
from wardlake.sources.scratch import Scratch
from wardlake.sources.store import TableStore


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with DST and a half-hour offset. Results must not depend on the time zone."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("wardlake-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[Scratch]:
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run_over(
    tmp_path_factory, store: TableStore, scratch: Scratch
) -> Callable[..., Run]:
    """Return a factory that builds a ``Run`` from rows keyed by input table. All runs in a test share one store."""

    def make_run(settings: Settings = DEFAULT_SETTINGS, **tables: list[dict]) -> Run:
        return Run(
            ParquetSource(write_inputs(tmp_path_factory.mktemp("inputs"), **tables)),
            store,
            scratch,
            settings,
        )

    return make_run


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def sample_expected(sample_dir: str) -> ExpectedTables:
    return ExpectedTables(sample_dir)


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return awkward.RandomFeedGenerator(seed=7).all_inputs()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def awkward_expected(awkward_dir: str) -> ExpectedTables:
    return ExpectedTables(awkward_dir)
