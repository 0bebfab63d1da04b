import os
from contextlib import contextmanager

import pytest

from paceline.plans.catalog import all_queries
from paceline.session import build_session
from paceline.sources.warehouse import Warehouse
from tests.awkward import write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a DST zone far from UTC, since results must not depend on its time zone."""
    session = build_session(
        "local[8,2]",
        {
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.default.parallelism": "2",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse at a path that requires URI escaping."""
    return Warehouse(spark, str(tmp_path / "the warehouse"))


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Run a catalog query by name on the given tables. Omitted tables are empty."""

    def run_query(name: str, **tables: list[dict]):
        return all_queries()[name](
            spark, write_tables(tmp_path_factory.mktemp("tables"), tables)
        )

    return run_query


@pytest.fixture(scope="session")
def settings(spark):
    """Temporarily override Spark session config within a ``with`` block."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = spark.conf.getAll
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                if key in original_conf:
                    spark.conf.set(key, original_conf[key])
                else:
                    spark.conf.unset(key)

    return override_conf
