import os
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from adlens.session import SHARED_DIR_CONF_KEY, build_session
from adlens.warehouse import Warehouse
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            SHARED_DIR_CONF_KEY: str(tmp_path_factory.mktemp("shared")),
            # Reduce compilation and file listing overhead, which dominates the suite's thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: sample data at two scale factors, an edge-case dataset and an empty dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01.",
            pytrace=False,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "tiny": str(data_dir / "sf0.001"),
        "sample": str(data_dir / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def run_ahead(request, spark):
    """Yield a function that submits ``job(session, **params)`` per selected test case and returns the futures by case.

    Small jobs spend most of their time waiting, so they run concurrently, with one Spark session per thread.
    """
    worker = threading.local()
    pool = ThreadPoolExecutor(
        4, initializer=lambda: setattr(worker, "spark", spark.newSession())
    )

    def submit_cases(test_func, job) -> dict:
        cases = (item for item in request.session.items if item.function is test_func)
        return {
            case: pool.submit(
                lambda params: job(worker.spark, **params), case.callspec.params
            )
            for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)
