"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from tests.awkward_archive import write_edge_case_archive
from tests.support import settings, write_archive
from tillhouse.jobs import JOBS
from tillhouse.session import LOCAL_MODE_LAUNCH_CONF, build_session
from tillhouse.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        **LOCAL_MODE_LAUNCH_CONF,
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small inputs still cross partition boundaries."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def archives(tmp_path_factory):
    """Return data directories by name: realistic samples, an edge-case archive and an empty one."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(samples_dir / "sf0.01"),
        "large": str(samples_dir / "sf0.1"),
        "awkward": write_edge_case_archive(tmp_path_factory.mktemp("awkward")),
        "empty": write_archive(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def job_results(request, spark, archives):
    """Run the jobs for a module's selected tests concurrently, since small jobs leave cores idle."""
    with ThreadPoolExecutor(4) as pool:

        @cache
        def submit_job(job, archive):
            return pool.submit(lambda: JOBS[job](spark, archives[archive]).toArrow())

        for item in request.session.items:
            if item.module is request.module and "result" in item.fixturenames:
                submit_job(item.callspec.params["job"], item.callspec.params["archive"])
        yield submit_job
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_results, job, archive):
    """Return the output of the test's ``job`` on its ``archive`` as an Arrow table."""
    return job_results(job, archive).result()
