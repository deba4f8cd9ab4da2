"""Tests for the Kafka commands, using a fake with the connector's columns and options."""

import json
import uuid
from collections import defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from roomtide.plans.ingestion.files import send_log_files
from roomtide.sources import kafka
from roomtide.streaming.live import follow_topics
from tests.support.tables import collect_rows

# Placeholder broker address. The tests never connect to it.
SERVERS = "broker.invalid:9092"


@pytest.fixture(autouse=True)
def stand_in(spark, tmp_path, monkeypatch):
    """Register a file-backed fake Kafka connector.

    The classes are defined locally so they are pickled by value and shipped with the tasks.
    """

    class FakeKafkaWriter(DataSourceWriter):
        def write(self, records):
            sent = [
                (record.topic, record.partition, record.value.decode())
                for record in records
            ]
            (tmp_path / f"{uuid.uuid4()}.json").write_text(json.dumps(sent))
            return WriterCommitMessage()

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, topics):
            self.topics = topics

        def initialOffset(self):
            return {"delivered": False}

        def read(self, start):
            return self.readBetweenOffsets(start, None), {"delivered": True}

        def readBetweenOffsets(self, start, end):
            files = [] if start["delivered"] else tmp_path.glob("*.json")
            sent = [record for file in files for record in json.loads(file.read_text())]
            sent_at = datetime(2024, 1, 5, tzinfo=UTC)
            return iter(
                [
                    (value.encode(), topic, partition, offset, sent_at)
                    for offset, (topic, partition, value) in enumerate(sent)
                    if topic in self.topics
                ]
            )

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return "value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def writer(self, schema, overwrite):
            assert self.options["kafka.bootstrap.servers"] == SERVERS
            return FakeKafkaWriter()

        def simpleStreamReader(self, schema):
            assert self.options["kafka.bootstrap.servers"] == SERVERS
            assert self.options["startingOffsets"] == "earliest"
            assert int(self.options["maxOffsetsPerTrigger"]) > 0
            return FakeKafkaStreamReader(self.options["subscribe"].split(","))

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(kafka, "CONNECTOR", FakeKafkaDataSource.name())


def test_ingests_only_subscribed_sensor_types(spark, tmp_path, out_dir):
    records = [
        f"2024-01-05 08:10:02.5 {key} 20.5 2.6" for key in ("7-0", "7-1", "7-2", "junk")
    ]
    (tmp_path / "gateway.log").write_text("\n".join(records))
    unroutable_df = send_log_files(spark, str(tmp_path / "gateway.log"), SERVERS)
    assert collect_rows(unroutable_df) == [(records[3], "malformed_key")]

    job = follow_topics(spark, SERVERS, out_dir, sensor_types=[0, 2], once=True)
    job.wait()
    assert collect_rows(job.read("landing"), "line") == [
        (f"0 {records[0]}",),
        (f"2 {records[2]}",),
    ]


def test_each_partition_is_written_by_one_producer_in_time_order(spark, tmp_path):
    lines = [
        f"2024-01-05 08:10:{n * 7 % 60:02d}. {n % 16}-{n % 3} 20.5 2.6"
        for n in range(600)
    ]
    (tmp_path / "gateway.log").write_text("\n".join(lines))
    send_log_files(spark, str(tmp_path / "gateway.log"), SERVERS, partitions=4)

    producers = defaultdict(set)
    received = defaultdict(list)
    for file in tmp_path.glob("*.json"):
        for topic, partition, line in json.loads(file.read_text()):
            producers[topic, partition].add(file)
            received[topic, partition].append(line[:20])
    assert len(received) == 12 and sum(map(len, received.values())) == len(lines)
    assert all(timestamps == sorted(timestamps) for timestamps in received.values())
    assert all(len(files) == 1 for files in producers.values())
    assert len(set().union(*(producers["0", partition] for partition in range(4)))) > 1
