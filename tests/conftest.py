from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import HealthCheck, settings

from cardsift.operators.timeline import MIN_SLICE_ROWS_SETTING
from cardsift.plans.catalog import JOBS
from cardsift.session import build_session, configured
from tests.support.awkward import generate_edge_case_tables
from tests.support.frames import write_tables

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="class")
def start_jobs(request):
    """Yield a function that runs the jobs for a class's selected tests concurrently, as one leaves most cores idle."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)

    def submit_jobs(session, data_dir):
        return {
            name: pool.submit(lambda job: job(session, data_dir).toArrow(), JOBS[name])
            for name in dict.fromkeys(job_names)
        }

    yield submit_jobs
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def sliced(spark):
    """Yield a session configured to split even a small hot-key account into many slices."""
    with configured(spark, {MIN_SLICE_ROWS_SETTING: "1"}):
        yield spark
