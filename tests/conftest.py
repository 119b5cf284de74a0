from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from plantledger.session import get_or_create_session
from tests.datasets import make_dirty_tables, make_small_plant
from tests.support import write_dataset

# The test tables are tiny, so the JVM's optimizing JIT compiler is not worth its overhead.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_or_create_session(
        "plantledger tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def final_plan(
    capsys: pytest.CaptureFixture, setting: Callable
) -> Callable[[DataFrame], str]:
    """Return a function that executes a DataFrame and returns its final AQE physical plan."""
    setting("spark.sql.maxMetadataStringLength", 1000)

    def explain(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.rsplit("== Initial Plan ==", 1)[0]

    return explain


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the supplied sample dataset (about 60,000 production rows)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset covering every kind of data quality issue and return its path."""
    return write_dataset(tmp_path_factory.mktemp("messy"), **make_dirty_tables(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of empty tables and return its path."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def plant(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes the small plant dataset, whose costs were computed by hand.

    Keyword arguments to the factory add or override tables.
    """
    return lambda **tables: write_dataset(
        tmp_path / "source", **{**make_small_plant(), **tables}
    )


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")
