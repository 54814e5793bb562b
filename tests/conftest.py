import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starsift.operators.terms import Lexicon
from starsift.settings import BROADCAST_BYTES, DICTIONARY_ENTRIES
from tests import odd_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--exhaustive", action="store_true", help="also run the slow query sweeps"
    )


def pytest_collection_modifyitems(
    config: pytest.Config, items: list[pytest.Item]
) -> None:
    if not config.getoption("--exhaustive"):
        deselected = [item for item in items if item.get_closest_marker("exhaustive")]
        config.hook.pytest_deselected(items=deselected)
        items[:] = [item for item in items if item not in deselected]


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.shuffle.sort.bypassMergeThreshold", "1")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.build_tables(), [])
    )


@pytest.fixture(scope="session")
def lexicon(spark: SparkSession) -> Lexicon:
    stop_words = [("the",), ("it",), ("is",), ("does",), ("the",)]
    lemmas = [
        ("books", "book"),
        ("batteries", "battery"),
        ("does", "doe"),
        ("axes", "ax"),
    ]
    return Lexicon(
        spark.createDataFrame(stop_words, "word string"),
        spark.createDataFrame(lemmas, "form string, lemma string"),
    )


@pytest.fixture
def nothing_fits(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds to force the code paths for tables too large to broadcast."""
    limits = {BROADCAST_BYTES.key: 0, DICTIONARY_ENTRIES.key: 3}
    limits["spark.sql.autoBroadcastJoinThreshold"] = -1
    for key, value in limits.items():
        spark.conf.set(key, value)
    yield
    for key in limits:
        spark.conf.unset(key)
