from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from comeback.session import build_session
from tests.brute_force import ExpectedResults, expected_for
from tests.builders import write_tables
from tests.compare import LARGE_DATA_CONF, settings
from tests.odd_shop import EdgeCaseShopGenerator
from tests.runs import Run

# Test inputs are too small to offset the overhead of the optimizing JIT compiler or a concurrent GC.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        os.cpu_count(),
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "4",
            # Results must not depend on the session time zone, so run the tests in a non-UTC zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return EdgeCaseShopGenerator().write(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    """Write a dataset with model weights but no visits."""
    return write_tables(
        tmp_path_factory.mktemp("empty_shop"),
        model_weights=EdgeCaseShopGenerator().weights(),
    )


@pytest.fixture(scope="module")
def started_runs(request, spark, tmp_path_factory):
    """Submit the jobs for this module's selected tests. Jobs on `odd_shop` run with LARGE_DATA_CONF."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "run" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {}
        for job, dataset in dict.fromkeys(
            test.callspec.params["run"] for test in tests
        ):
            session, output_dir = (
                large_data_session if dataset == "odd_shop" else spark
            ), tmp_path_factory.mktemp("output")
            futures[job, dataset] = pool.submit(
                Run.of, session, job, request.getfixturevalue(dataset), output_dir
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs) -> Run:
    return started_runs[request.param].result()


@pytest.fixture
def expected(run) -> ExpectedResults:
    return expected_for(run.data_dir)
