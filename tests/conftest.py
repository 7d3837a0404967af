from __future__ import annotations

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.hostile import generate_adversarial_tables
from tests.support import session_settings, write_tables
from tiffin.jobs.catalog import JOBS
from tiffin.plans import admission, components, joins, matching, ordering
from tiffin.session import build_session
from tiffin.sources.releases import Release, load_tables
from tiffin.sources.scratch import materialize


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Allow extra stage retries because one test deletes shuffle output up to ten times.
        "spark.stage.maxConsecutiveAttempts": "20",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@contextmanager
def _force_large_data_paths(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "BLOCK_BITS", 3)
        patch.setattr(admission, "LEFTOVER_SHARES", 0.3)
        patch.setattr(components, "LINKS_PER_BATCH", 25)
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        patch.setattr(matching, "RANKS_PER_PAGE", 4)
        yield


@pytest.fixture
def as_on_a_cluster(spark):
    """Force the large-data code paths on small inputs: no broadcast joins, many blocks and pages, multiple passes."""
    with _force_large_data_paths(spark):
        yield


@dataclass(frozen=True)
class JobRun:
    name: str
    input_dir: str
    output_dir: str
    result: DataFrame

    @property
    def before(self) -> Release:
        return load_tables(self.result.sparkSession, self.input_dir)

    @property
    def published(self) -> Release:
        return load_tables(self.result.sparkSession, self.output_dir)


def _get_job_name(test) -> str:
    return test.get_closest_marker("job").args[0]


@pytest.fixture(scope="session", params=["sample", "hostile", "empty"])
def _runs(request, spark, tmp_path_factory):
    """Run the jobs for all selected tests on one dataset. Jobs run concurrently because each leaves most cores idle."""
    input_dir = request.getfixturevalue(f"{request.param}_dir")
    output_root = tmp_path_factory.mktemp("runs")
    tests = [test for test in request.session.items if "_runs" in test.fixturenames]
    job_names = {
        _get_job_name(test)
        for test in tests
        if test.callspec.params["_runs"] == request.param
    }

    def run_job(name: str) -> JobRun:
        output_args = (
            [str(output_root / name)]
            if "output_dir" in inspect.signature(JOBS[name]).parameters
            else []
        )
        return JobRun(
            name,
            input_dir,
            str(output_root / name),
            materialize(JOBS[name](spark, input_dir, *output_args), "result"),
        )

    with (
        _force_large_data_paths(spark) if request.param == "hostile" else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, name) for name in sorted(job_names, reverse=True)
        }


@pytest.fixture
def run(request, _runs) -> JobRun:
    """Return the job run for the test's `job` marker, parametrized over the sample, adversarial and empty datasets.

    The adversarial (`hostile`) dataset also exercises the large-data code paths.
    """
    return _runs[_get_job_name(request.node)].result()
