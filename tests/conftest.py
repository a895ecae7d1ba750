"""Shared pytest fixtures for Spark sessions and test data."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest

from matinee.jobs import JOBS
from matinee.operators.staging import ensure_staged
from matinee.operators.tiles import CandidateBlocks
from matinee.session import TILE_SIZE_SETTING, build_session
from matinee.sources.store import Store
from tests.sample_data import sample_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the jobs on this folder of TEST_DATA_DIR instead of the sample",
    )
    parser.addoption(
        "--spark-conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    """A local Spark session that retries a failed task once.

    The time zone is deliberately far from UTC, because results must not depend on it.
    """
    overrides = dict(
        pair.split("=", 1) for pair in request.config.getoption("--spark-conf", [])
    )
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
        | overrides
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """A session that forces large-table plans by disabling broadcast joins and shrinking tiles."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TILE_SIZE_SETTING, "12k")
    return session


@pytest.fixture(scope="module", params=["spark", "cramped"])
def any_session(request):
    """Parametrize a test over both sessions, for code whose plan depends on input size."""
    return request.getfixturevalue(request.param)


class RoutingStats(NamedTuple):
    """The number of (query, block) pairs and the total block count of one ``map_routed`` call."""

    n_queries: int
    n_blocks: int


@pytest.fixture
def visits(monkeypatch) -> list[RoutingStats]:
    """Record routing statistics for each call to ``CandidateBlocks.map_routed``."""
    calls, map_routed = [], CandidateBlocks.map_routed

    def spy_map_routed(blocks, queries, key, function, schema):
        staged = ensure_staged(queries)
        calls.append(RoutingStats(staged.n_rows, blocks.count))
        return map_routed(blocks, staged, key, function, schema)

    monkeypatch.setattr(CandidateBlocks, "map_routed", spy_map_routed)
    return calls


@pytest.fixture(scope="session")
def shared_tables() -> Path:
    """The directory containing the shared tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory) -> str:
    """A directory of small sample tables with many edge cases."""
    return write_tables(tmp_path_factory.mktemp("sample"), **sample_tables())


@pytest.fixture(scope="session")
def data_dir(request, sample_dir) -> str:
    """The input directory for comparing jobs with their SQL or brute-force references."""
    name = request.config.getoption("--tables", None)
    return str(request.getfixturevalue("shared_tables") / name) if name else sample_dir


@pytest.fixture(scope="module")
def job_runs(request, spark, data_dir, tmp_path_factory) -> dict[str, Future]:
    """Run the job of each selected ``job``-marked test in the module; return futures by node ID.

    Query planning dominates the runtime on small data, so several jobs run concurrently.
    """

    def run_job(mark: pytest.Mark, output_dir: Path) -> tuple[pa.Table, Store]:
        job = JOBS[mark.args[0]]
        has_output = "output_dir" in inspect.signature(job).parameters
        options = (
            {**mark.kwargs, "output_dir": str(output_dir)}
            if has_output
            else mark.kwargs
        )
        return job(spark, data_dir, **options).toArrow(), Store(spark, str(output_dir))

    with ThreadPoolExecutor(5) as pool:
        return {
            test.nodeid: pool.submit(run_job, mark, tmp_path_factory.mktemp("output"))
            for test in request.session.items
            if test.module is request.module
            and (mark := test.get_closest_marker("job"))
        }


@pytest.fixture
def result(request, job_runs) -> pa.Table:
    """The result of running the job named in the test's ``job`` marker on ``data_dir``."""
    return job_runs[request.node.nodeid].result()[0]


@pytest.fixture
def outputs(request, job_runs) -> Store:
    """The output store of the job named in the test's ``job`` marker."""
    return job_runs[request.node.nodeid].result()[1]
