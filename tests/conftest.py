import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests import odd_tables
from wickline.operators.blocks import BLOCK_ROWS_CONFIG_KEY
from wickline.operators.joins import BROADCAST_BYTES_KEY
from wickline.session import build_session, configured

_FUTURE_KEY = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem):
    """Run all cases of a test marked ``concurrent`` in parallel, since one small query leaves most cores idle."""
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        fixtures = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(max_workers=4) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_func:
                    item.stash[_FUTURE_KEY] = pool.submit(
                        test_func, **fixtures | item.callspec.params
                    )
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a daylight saving time zone. Results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "8g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small dataset of edge-case rows and return its directory."""
    output_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def folders(data_dir, odd_dir):
    return {"sample": data_dir, "odd": odd_dir}


@pytest.fixture
def small_blocks(spark):
    """Split every series longer than 60 rows into blocks. By default, only very long series are split."""
    with configured(spark, {BLOCK_ROWS_CONFIG_KEY: 60}):
        yield


@pytest.fixture
def nothing_broadcast(spark):
    """Treat every lookup table as too large to broadcast."""
    with configured(spark, {BROADCAST_BYTES_KEY: -1}):
        yield
