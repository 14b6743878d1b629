import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rulewatch.session import build_session
from tests import tables

# The tests run thousands of tiny jobs, which finish faster with only the JVM's C1 JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        # Use a large UTC offset with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("rulewatch tests", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_data() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def largest_sample_data() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def edge_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write(tmp_path_factory.mktemp("edge"), **tables.EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write(
        tmp_path_factory.mktemp("messy"), **tables.make_messy_tables(seed=7)
    )
