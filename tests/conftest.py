import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallymill.session import build_session
from tallymill.settings import BROADCAST_BYTES, ROWS_PER_SALT
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import ShuffleMetrics, get_shuffle_metrics, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the folder below TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tallymill-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Use a half-hour UTC offset with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--scale", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(EDGE_CASE_TABLES, [])
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force the large-input code paths on small data: no broadcasts, salted keys and multiple partitions."""
    configure(BROADCAST_BYTES.key, -1)
    configure(ROWS_PER_SALT.key, 3)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def shuffles(spark, configure, monkeypatch) -> list[ShuffleMetrics]:
    """Collect shuffle metrics for every checkpoint and Parquet write during the test."""
    configure("spark.sql.adaptive.enabled", False)
    dataframe_cls, metrics = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        metrics.extend(get_shuffle_metrics(df._jdf.queryExecution().executedPlan()))
        return checkpointed_df

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        # A write does not retain its executed plan, so run the query separately to get the metrics.
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        metrics.extend(get_shuffle_metrics(execution.executedPlan()))
        original_parquet(writer, path)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return metrics
