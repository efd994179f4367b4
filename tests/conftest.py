import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from feedmart.session import build_session
from tests.support import hostile
from tests.support.crashes import CrashInjector

# Plan small datasets like large ones by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a time zone far from UTC to catch time-zone-dependent results."""
    session = build_session(
        "feedmart tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            # On datasets this small, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory):
    return hostile.write_dataset(
        tmp_path_factory.mktemp("hostile"), hostile.make_tables(seed=7)
    )


@pytest.fixture(scope="module")
def saboteur():
    with CrashInjector().watching() as injector:
        yield injector


@pytest.fixture
def configure(spark):
    """Override session config for the duration of one test."""
    original_settings = []

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_settings.append((key, spark.conf.get(key)))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in reversed(original_settings):
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def session_as_if_large(spark):
    session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def side_by_side(request, tmp_path_factory):
    """Run the module's selected tests concurrently, since a single test on small data leaves cores idle.

    These tests may use parametrized arguments, ``tmp_path``, and module- or session-scoped fixtures.
    """

    def resolve_argument(test, name):
        parameters = test.callspec.params if hasattr(test, "callspec") else {}
        if name in parameters:
            return parameters[name]
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    def submit_test(test):
        names = inspect.signature(test.function).parameters
        return pool.submit(
            test.function, *(resolve_argument(test, name) for name in names)
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            test: submit_test(test)
            for test in request.session.items
            if test.module is request.module
        }
        pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    """Wait for the result of a test already submitted by ``side_by_side`` instead of running it again."""
    if "side_by_side" not in pyfuncitem.funcargs:
        return None
    pyfuncitem.funcargs["side_by_side"][pyfuncitem].result()
    return True
