import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from shardwake.queries.catalog import QUERIES
from shardwake.session import BLOCK_ROWS, BROADCAST_BYTES, SLICE_ROWS, build_session
from tests.support.hostile import EdgeCaseGenerator, write_tables

# These limits let a few hundred rows exercise the code paths intended for the largest inputs.
SMALL_SIZE_LIMITS = {SLICE_ROWS[0]: "24", BLOCK_ROWS[0]: "20", BROADCAST_BYTES[0]: "0"}


@pytest.fixture(scope="session")
def spark():
    overrides = {
        "spark.driver.memory": "6g",
        # The tests run many tiny jobs, too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_session(spark):
    """Return a factory for sessions with small size limits, no broadcast joins and a time zone that observes DST."""

    def create_session():
        session = spark.newSession()
        overrides = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
            "spark.sql.session.timeZone": "America/St_Johns",
        }
        for name, value in (SMALL_SIZE_LIMITS | overrides).items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hostile"), EdgeCaseGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def folders(sample_dir, hostile_dir, empty_dir):
    return {"sample": sample_dir, "hostile": hostile_dir, "empty": empty_dir}


@pytest.fixture(scope="session", autouse=True)
def results(request):
    """Yield result futures for the selected ``whole_query`` tests, keyed by query name and dataset.

    Small jobs spend most of their time waiting, so several run in the background alongside the other tests.
    """
    query_tests = (
        item for item in request.session.items if item.get_closest_marker("whole_query")
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in query_tests
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for name, dataset in cases:
        spark, make_constrained_session, folders = map(
            request.getfixturevalue, ("spark", "strained_session", "folders")
        )
        make_session = (
            make_constrained_session if dataset == "hostile" else spark.newSession
        )
        futures[name, dataset] = pool.submit(
            run_query, name, make_session, folders[dataset]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


def run_query(name, make_session, folder):
    return QUERIES[name](make_session(), folder).toArrow()
