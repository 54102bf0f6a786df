"""Message topics backed by Kafka or by a directory of Parquet files.

Both are read as `message_id`, `broker_ts`, `message_key` and `payload`. Both are written from a
string or binary `payload` column, without message keys.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerwind.sources import storage
from ledgerwind.sources.datasets import table_path
from ledgerwind.sources.files import repartition_single_file, stream_parquet
from ledgerwind.sources.sinks import write_if_absent

ENVELOPE_SCHEMA = (
    "message_id bigint, broker_ts timestamp, message_key binary, payload binary"
)
KAFKA_FORMAT = "kafka"

_PARTITION_BITS = 16
_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the Spark Kafka connector, to which `options` are passed."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def source_options(self) -> dict[str, str]:
        subscription = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {"kafka.bootstrap.servers": self.servers, **subscription, **self.options}

    @property
    def sink_options(self) -> dict[str, str]:
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **client_options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(
            spark.read.format(KAFKA_FORMAT).options(**self.source_options).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(
            spark.readStream.format(KAFKA_FORMAT).options(**self.source_options).load()
        )

    def prepare(self, spark: SparkSession) -> None:
        """No-op: Kafka topics are created by the cluster administrator."""

    def publish(self, payloads_df: DataFrame) -> None:
        self._as_records(payloads_df).write.format(KAFKA_FORMAT).options(
            **self.sink_options
        ).save(mode="append")

    def publish_batch(self, payloads_df: DataFrame, batch_name: str) -> None:
        """Publish a micro-batch. Kafka cannot deduplicate by `batch_name`, so a retried batch is delivered again."""
        self.publish(payloads_df)

    def writer(self, payloads_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer with at-least-once delivery."""
        return (
            self._as_records(payloads_df)
            .writeStream.format(KAFKA_FORMAT)
            .options(**self.sink_options)
        )

    @staticmethod
    def _as_messages(records_df: DataFrame) -> DataFrame:
        """Map Kafka records to the envelope schema. Message IDs are unique and increase within a partition."""
        return records_df.select(
            (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
                "message_id"
            ),
            F.col("timestamp").alias("broker_ts"),
            F.col("key").alias("message_key"),
            F.col("value").alias("payload"),
        )

    @staticmethod
    def _as_records(payloads_df: DataFrame) -> DataFrame:
        return payloads_df.select(F.col("payload").cast("binary").alias("value"))


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Write to it with either the publish methods or a single `writer`, not both.

    Disable `spread` to skip repartitioning if the consumer does not parse the payloads or shuffles them first.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    spread: bool = True

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(
            spark.read.schema(ENVELOPE_SCHEMA)
            .options(**_RECURSIVE_LOOKUP_OPTIONS)
            .parquet(self.path)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(
            stream_parquet(
                spark,
                self.path,
                ENVELOPE_SCHEMA,
                {**_RECURSIVE_LOOKUP_OPTIONS, **self.options},
            )
        )

    def prepare(self, spark: SparkSession) -> None:
        """Create the directory so that consumers can start before the first message arrives."""
        storage.make_folder(spark, self.path)

    def publish(self, payloads_df: DataFrame) -> None:
        self._ensure_no_writer(payloads_df.sparkSession)
        self._stamped(payloads_df).write.mode("append").parquet(self.path)

    def publish_batch(self, payloads_df: DataFrame, batch_name: str) -> None:
        """Atomically publish a micro-batch, unless `batch_name` has already been published."""
        self._ensure_no_writer(payloads_df.sparkSession)
        write_if_absent(self._stamped(payloads_df), self.path, batch_name)

    def writer(self, payloads_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer with exactly-once delivery."""
        return (
            self._stamped(payloads_df)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _ensure_no_writer(self, spark: SparkSession) -> None:
        if storage.exists(spark, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"a stream feeds {self.path}, so its readers would not see these messages"
            )

    @staticmethod
    def _stamped(payloads_df: DataFrame) -> DataFrame:
        broker_ts = F.timestamp_millis(F.unix_millis(F.current_timestamp()))
        return payloads_df.select(
            broker_ts.alias("broker_ts"), F.col("payload").cast("binary")
        )

    def _as_messages(self, stored_df: DataFrame) -> DataFrame:
        """Select the envelope columns, deriving missing message IDs from the file name and row index."""
        fallback_id = F.shiftrightunsigned(
            F.xxhash64("_metadata.file_name"), 2
        ) + F.col("_metadata.row_index")
        message_id = F.coalesce("message_id", fallback_id).alias("message_id")
        messages_df = stored_df.select(
            message_id, "broker_ts", "message_key", "payload"
        )
        return (
            repartition_single_file(messages_df, self.path, "message_id")
            if self.spread
            else messages_df
        )


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Return the topic at `kafka://host:port[,host:port]/name` or a directory path, with options after a `?`."""
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    if not location.startswith("kafka://"):
        return FolderTopic(location, options)
    if match := re.fullmatch(r"kafka://([^/]+)/([^/]+)", location):
        return KafkaTopic(match[1], match[2], options)
    raise ValueError(f"expected kafka://host:port/name, got {location}")


def get_stored_topic(
    data_dir: str, table_name: str, spread: bool = True
) -> FolderTopic:
    """Return the topic backed by the table `table_name` in `data_dir`."""
    return FolderTopic(table_path(data_dir, table_name), spread=spread)
