import os

import pytest

from rooftally.operators import components, joins, ranking
from rooftally.session import build_session
from tests import small_site
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler, which does not pay off for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def site_dir(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("site"), **small_site.make_crawl_tables()
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(params=["small", "large"])
def any_size(request, monkeypatch):
    """Run a test twice: with default thresholds, then with low ones to force large-input paths."""
    if request.param == "large":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
        monkeypatch.setattr(joins, "VALUES_PER_CELL", 2)
        monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 25)
        monkeypatch.setattr(components, "LINKS_PER_TASK", 10)
