"""Tests for the options passed to Spark's external connectors. No server is started; all addresses are fake."""

import json

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tallymill.cli.main import main
from tallymill.streaming import sources
from tallymill.streaming.positions import MessageCopyJob


class ConnectionAttempted(Exception):
    """Raised to abort a command just before it would connect."""


@pytest.fixture
def settings_of(spark, monkeypatch):
    """Provide a function that runs a command up to its first connector call and returns that call's options."""

    def intercept_call(self, **options):
        raise ConnectionAttempted(options)

    def run(connector: type, method: str, command: str) -> dict[str, str]:
        monkeypatch.setattr(connector, method, intercept_call)
        with pytest.raises(ConnectionAttempted) as exc_info:
            main(command.split())
        return exc_info.value.args[0]

    return run


def test_kafka_source_receives_group_id_rate_limit_and_extra_options(
    settings_of, tmp_path
):
    command = (
        f"stream traffic kafka broker:1 {tmp_path} a b --group roads --max-per-batch 7"
    )
    assert settings_of(
        DataStreamReader,
        "load",
        f"{command} --source-options kafka.security.protocol=SSL",
    ) == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:1",
        "subscribe": "a,b",
        "kafka.group.id": "roads",
        "maxOffsetsPerTrigger": "7",
        "startingOffsets": "earliest",
        "kafka.security.protocol": "SSL",
    }


def test_kafka_source_starts_from_saved_consumer_group_offsets(
    spark, settings_of, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        sources,
        "kafka_partitions",
        lambda spark, topics, settings: dict.fromkeys(topics, [0, 1]),
    )
    MessageCopyJob(spark, tmp_path, "ours").seek({("a", 1): 42, ("unsubscribed", 0): 5})
    MessageCopyJob(spark, tmp_path, "theirs").seek({("a", 0): 99})
    options = settings_of(
        DataStreamReader,
        "load",
        f"stream deliver kafka broker:1 {tmp_path} a b --group ours",
    )
    assert json.loads(options["startingOffsets"]) == {
        "a": {"0": -2, "1": 42},
        "b": {"0": -2, "1": -2},
    }


def test_socket_source_receives_host_and_port(settings_of, tmp_path):
    options = settings_of(
        DataStreamReader,
        "load",
        f"stream interval-words socket host.example:99 {tmp_path} text",
    )
    assert options == {
        "format": "socket",
        "host": "host.example",
        "port": "99",
        "includeTimestamp": "true",
    }


@pytest.mark.parametrize(
    ("store", "place"),
    [
        (
            "jdbc:made-up://db",
            {"format": "jdbc", "url": "jdbc:made-up://db", "dbtable": "passes"},
        ),
        (
            "kudu://one:1,two:1",
            {"format": "kudu", "kudu.master": "one:1,two:1", "kudu.table": "passes"},
        ),
    ],
)
def test_store_connectors_receive_read_and_write_options(
    settings_of, awkward_dir, store, place
):
    options = "partitionColumn=id numPartitions=8 sessionInitStatement=a=b"
    expected = {
        **place,
        "partitionColumn": "id",
        "numPartitions": "8",
        "sessionInitStatement": "a=b",
    }
    save_command = (
        f"run plate_top10 {awkward_dir} --save {store} passes --save-options {options}"
    )
    assert settings_of(DataFrameWriter, "save", save_command) == {
        **expected,
        "mode": "append",
    }
    assert (
        settings_of(
            DataFrameReader,
            "load",
            f"readable-plates {store} passes hphm --options {options}",
        )
        == expected
    )
    assert (
        settings_of(
            DataFrameReader, "load", f"rules {store} passes --options {options}"
        )
        == expected
    )
