"""Replay stored messages in batches to backfill a stream as if it had run periodically."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from ledgerwind.sources import storage
from ledgerwind.sources.sinks import write_parquet
from ledgerwind.sources.topics import FolderTopic
from ledgerwind.workspace import scratch_folder


def replay_in_batches(messages: DataFrame, batch_key: Column) -> Iterator[FolderTopic]:
    """Yield a cumulative topic for each value of `batch_key`, in lexicographic order.

    The messages are written once, partitioned by `batch_key`, and each topic includes one more partition
    than the last. If there are no messages, a single empty topic is yielded.
    """
    spark = messages.sparkSession
    with scratch_folder(spark, "deliveries") as folder:
        write_parquet(
            messages.withColumn("delivery", batch_key),
            folder,
            partition_by=["delivery"],
        )
        partitions = storage.list_names(spark, folder, "delivery=*")
        for count in range(1, len(partitions) + 1):
            yield FolderTopic(f"{folder}/{{{','.join(partitions[:count])}}}")
        if not partitions:
            yield FolderTopic(folder)
