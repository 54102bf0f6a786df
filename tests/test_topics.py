"""Tests for topic addresses and transports. The broker hostnames are placeholders and are never contacted."""

import datetime
import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from ledgerwind.sources.topics import FolderTopic, open_topic
from ledgerwind.streaming.records import publish_files
from ledgerwind.streaming.runner import start, await_queries
from tests.rows import parse_timestamp, collect_sorted_rows


@pytest.fixture
def lines(tmp_path):
    (tmp_path / "lines.txt").write_text("é\n\né\n")
    return [str(tmp_path / "lines.txt")]


def make_fake_kafka_source(storage_dir: str):
    """Return a file-backed data source that has the Kafka connector's columns and records its write options."""

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            batch = {
                "options": self.options,
                "values": [bytes(row.value).decode() for row in rows],
            }
            Path(storage_dir, f"{uuid.uuid4().hex}.json").write_text(json.dumps(batch))
            return WriterCommitMessage()

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.topic = options["subscribe"]

        def read(self, _):
            timestamp = datetime.datetime(2020, 1, 1, tzinfo=datetime.UTC)
            for partition, file in enumerate(sorted(Path(storage_dir).glob("*.json"))):
                batch = json.loads(file.read_text())
                for offset, value in enumerate(
                    batch["values"] if batch["options"]["topic"] == self.topic else []
                ):
                    yield None, value.encode(), partition, offset, timestamp

    class StreamWriter(DataSourceStreamWriter):
        def __init__(self, options):
            self.writer = Writer(options)

        def write(self, rows):
            return self.writer.write(rows)

    class StreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.reader = Reader(options)

        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            rows = list(self.reader.read(None))
            return iter(rows[start["read"] :]), {"read": len(rows)}

    class FakeKafkaSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return Reader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def streamWriter(self, schema, overwrite):
            return StreamWriter(self.options)

    return FakeKafkaSource


def test_open_topic_parses_addresses():
    topic = open_topic(
        "kafka://a.example:9092,b.example:9092/raw?maxOffsetsPerTrigger=10&kafka.client.id=x"
    )
    client_options = {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "kafka.client.id": "x",
    }
    subscription_options = {
        "subscribe": "raw",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }
    assert topic.source_options == client_options | subscription_options
    assert topic.sink_options == client_options | {"topic": "raw"}
    assert open_topic("/topics/raw?maxFilesPerTrigger=1") == FolderTopic(
        "/topics/raw", {"maxFilesPerTrigger": "1"}
    )
    with pytest.raises(ValueError):
        open_topic("kafka://a.example:9092")


@pytest.fixture
def stand_in_broker(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgerwind.sources.topics.KAFKA_FORMAT", "stand_in")
    spark.dataSource.register(make_fake_kafka_source(str(tmp_path)))


def test_kafka_and_folder_topics_return_same_messages_with_unique_ids(
    spark, tmp_path, lines, stand_in_broker
):
    for topic in (
        open_topic("kafka://a.example:9092/raw"),
        open_topic(str(tmp_path / "topic")),
    ):
        for _ in range(2):
            publish_files(spark, lines, topic)
        ids, timestamps, keys, payloads = zip(*collect_sorted_rows(topic.read(spark)))
        assert sorted(payloads) == [b""] * 2 + ["é".encode()] * 4
        assert (len(set(ids)), set(keys)) == (6, {None})
        assert min(timestamps) >= parse_timestamp("2020-01-01")


def test_stream_reads_and_writes_kafka_topics(spark, tmp_path, lines, stand_in_broker):
    source_topic, sink_topic = (
        open_topic(f"kafka://a.example:9092/{name}") for name in ("raw", "copy")
    )
    publish_files(spark, lines, source_topic)
    await_queries(
        start(
            spark,
            sink_topic.writer(source_topic.stream(spark)),
            str(tmp_path / "checkpoint"),
            interval=None,
        )
    )
    assert collect_sorted_rows(sink_topic.read(spark), "payload") == [
        (b"",),
        ("é".encode(),),
        ("é".encode(),),
    ]


def test_folder_topic_used_as_streaming_sink_rejects_batch_writes(spark, feed, lines):
    sink_topic = FolderTopic(feed.output)
    feed.send("a")
    await_queries(
        start(
            spark,
            sink_topic.writer(feed.topic.stream(spark)),
            feed.checkpoint,
            interval=None,
        )
    )
    with pytest.raises(ValueError, match="a stream feeds"):
        publish_files(spark, lines, sink_topic)
