import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from foliomart.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone far from UTC with daylight saving to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def in_parallel(request):
    """Yield a function that runs a check concurrently for each ``query`` in the module's selected tests.

    On small tables, query planning dominates the runtime and leaves most cores idle.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    queries = [
        test.callspec.params["query"] for test in tests if "query" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)

    def submit_checks(check: Callable[[str], None]) -> dict[str, Future]:
        return {query: pool.submit(check, query) for query in dict.fromkeys(queries)}

    yield submit_checks
    pool.shutdown(cancel_futures=True)
