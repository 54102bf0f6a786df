"""Streaming jobs that maintain tables from the research topics."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.functions.dates import DateRepair, period_number
from ledgerwind.functions.text import all_non_empty
from ledgerwind.ingest.decode import (
    REASON,
    is_empty_or_header,
    reject_reason,
    split_fields,
)
from ledgerwind.layouts import RESEARCH_MESSAGE, Layout, merged_schema
from ledgerwind.operators.joins import join_summary
from ledgerwind.operators.ranking import first_per_key
from ledgerwind.operators.reshape import as_doubles
from ledgerwind.payments import (
    AMOUNT,
    PAID_ON,
    PROGRAM_YEAR,
    PUBLICATION,
    select_fields,
    published,
)
from ledgerwind.sources.datasets import read_research
from ledgerwind.sources.topics import Topic, get_stored_topic
from ledgerwind.sources.versioned import UpsertTable
from ledgerwind.streaming.codec import as_lines, decode_well_formed_records
from ledgerwind.streaming.runner import (
    LARGE_STATE_SETTINGS,
    DEFAULT_TRIGGER_INTERVAL,
    start,
    start_append_stream,
    build_upsert_writer,
    await_queries,
)
from ledgerwind.workspace import create_temp_folder

FLAG_SCHEMA = (
    "message_id bigint, record_id string, payer_id string, "
    "amount decimal(18,2), stored_max decimal(18,2), reason string"
)

_LATEST_MESSAGE_ORDER = ("published", "broker_ts", "message_id")


def payer_totals_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, ["payer", PROGRAM_YEAR])


def start_payer_totals(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Upsert the message count and total amount per payer and program year into the `payer_totals_table` at `path`."""
    records = decode_well_formed_records(
        topic.stream(spark), columns=["payer_name", PROGRAM_YEAR, AMOUNT]
    )
    totals = (
        select_fields(records, "payer", PROGRAM_YEAR, "amount")
        .groupBy("payer", PROGRAM_YEAR)
        .agg(F.count("*").alias("n_messages"), F.sum("amount").alias("total"))
    )
    return start(
        spark,
        build_upsert_writer(totals, payer_totals_table(spark, path)),
        checkpoint,
        interval,
    )


def topic_health_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, ["minute_start"])


def start_topic_health(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    layout: Layout = RESEARCH_MESSAGE,
    dates: DateRepair = DateRepair(),
) -> StreamingQuery:
    """Upsert a CSV topic's validation counts per broker minute into the `topic_health_table` at `path`.

    There is no watermark, so late messages are always counted, at the cost of one small state row per minute.
    """
    is_skipped = F.col("skipped")
    is_rejected = F.col(REASON).isNotNull()
    outcomes = split_fields(as_lines(topic.stream(spark)), layout.columns).select(
        F.timestamp_seconds(period_number("broker_ts", 60) * 60).alias("minute_start"),
        is_empty_or_header(layout).alias("skipped"),
        reject_reason(layout, dates).alias(REASON),
        (dates.outcome(F.col(PAID_ON)) == "replaced").alias("repaired"),
    )
    counts = outcomes.groupBy("minute_start").agg(
        F.count_if(is_skipped).alias("n_skipped"),
        F.count_if(~is_skipped & is_rejected).alias("n_rejected"),
        F.count_if(~is_skipped & ~is_rejected).alias("n_accepted"),
        F.count_if(~is_skipped & ~is_rejected & F.col("repaired")).alias("n_repaired"),
    )
    return start(
        spark,
        build_upsert_writer(counts, topic_health_table(spark, path)),
        checkpoint,
        interval,
    )


def latest_records_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, ["record_id"], _LATEST_MESSAGE_ORDER)


def start_newest_records(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Upsert the latest published version of each record into the `latest_records_table` at `path`.

    Ties on publication date are broken by broker timestamp, then by message id. Arrival order is
    ignored, so a late-arriving older version never overwrites a newer one.
    """
    messages = topic.stream(spark).select("message_id", "broker_ts", "payload")
    records = (
        decode_well_formed_records(messages)
        .filter(all_non_empty("record_id"))
        .withColumn("published", published())
    )
    table = latest_records_table(spark, path)
    table.create(records.schema)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(
            first_per_key(
                batch_df,
                ["record_id"],
                [F.desc(column) for column in _LATEST_MESSAGE_ORDER],
            )
        )

    return start(
        spark, records.writeStream.foreachBatch(upsert_batch), checkpoint, interval
    )


def start_first_deliveries(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Deduplicate messages by payload and append the decoded records to `path`.

    The state holds a SHA-256 digest per payload, with no watermark, so duplicates are dropped however
    late they arrive. To limit skew from a hot payload, each task drops recent duplicates before the shuffle.
    """

    def drop_recent_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_digests = pa.array([], pa.binary())
        for batch in batches:
            digests = batch["digest"].unique()
            new_digests = digests.filter(pc.invert(pc.is_in(digests, previous_digests)))
            yield batch.take(pc.index_in(new_digests, batch["digest"]))
            previous_digests = digests

    hashed = topic.stream(spark).select(
        "payload", F.unhex(F.sha2("payload", 256)).alias("digest")
    )
    deduplicated = (
        hashed.mapInArrow(drop_recent_duplicates, hashed.schema)
        .dropDuplicates(["digest"])
        .select("payload")
    )
    return start_append_stream(
        decode_well_formed_records(deduplicated),
        path,
        checkpoint,
        interval,
        LARGE_STATE_SETTINGS,
    )


def start_history_flags(
    spark: SparkSession,
    topic: Topic,
    history: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append a flag for each payment that exceeds its payer's maximum in `history`, or whose payer has no history.

    The history is aggregated to one row per payer once at startup and is not reread for each micro-batch.
    If the aggregate is too large to broadcast, the join is salted by message id to avoid skew.
    """
    amount = F.col("amount")
    stored_max = F.col("stored_max")
    max_by_payer = history.groupBy("payer_id").agg(F.max(AMOUNT).alias("stored_max"))
    records = decode_well_formed_records(
        topic.stream(spark), columns=["record_id", "payer_id", AMOUNT]
    )
    is_valid = all_non_empty("payer_id") & amount.isNotNull()
    payments = select_fields(
        records, "message_id", "record_id", "payer_id", "amount"
    ).filter(is_valid)
    flags = (
        join_summary(
            payments, max_by_payer, ["payer_id"], "left", salt=F.col("message_id")
        )
        .withColumn(
            "reason",
            F.when(stored_max.isNull(), "no_history").when(
                amount > stored_max, "above_history"
            ),
        )
        .filter(F.col("reason").isNotNull())
    )
    return start_append_stream(flags, path, checkpoint, interval)


def stream_payer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the JSON topic and return total research funding per payer and program year."""
    folder = create_temp_folder(spark, "payer-totals")
    topic = get_stored_topic(data_dir, "research_json_topic")
    await_queries(
        start_payer_totals(
            spark, topic, f"{folder}/out", f"{folder}/checkpoint", interval=None
        )
    )
    return as_doubles(payer_totals_table(spark, f"{folder}/out").read(), "total")


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute counts of skipped, rejected, accepted and repaired lines in the CSV topic."""
    folder = create_temp_folder(spark, "topic-health")
    topic = get_stored_topic(data_dir, "research_csv_topic")
    await_queries(
        start_topic_health(
            spark, topic, f"{folder}/out", f"{folder}/checkpoint", interval=None
        )
    )
    return topic_health_table(spark, f"{folder}/out").read()


def stream_upsert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each research record in the JSON topic."""
    folder = create_temp_folder(spark, "newest-records")
    topic = get_stored_topic(data_dir, "research_json_topic")
    await_queries(
        start_newest_records(
            spark, topic, f"{folder}/out", f"{folder}/checkpoint", interval=None
        )
    )
    records = latest_records_table(spark, f"{folder}/out").read()
    return select_fields(
        records,
        "record_id",
        "message_id",
        "published",
        "change_type",
        "payer",
        "amount",
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the JSON topic, deduplicated by payload to drop redelivered messages."""
    folder = create_temp_folder(spark, "first-deliveries")
    topic = get_stored_topic(data_dir, "research_json_topic", spread=False)
    await_queries(
        start_first_deliveries(
            spark, topic, f"{folder}/out", f"{folder}/checkpoint", interval=None
        )
    )
    records = spark.read.schema(merged_schema([RESEARCH_MESSAGE])).parquet(
        f"{folder}/out"
    )
    return select_fields(
        records, "record_id", F.col(PUBLICATION).alias("published"), "payer", "amount"
    )


def stream_flag_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments in the JSON topic that exceed their payer's largest stored research payment, or whose payer has none."""
    folder = create_temp_folder(spark, "history-flags")
    topic = get_stored_topic(data_dir, "research_json_topic")
    history = read_research(spark, data_dir)
    await_queries(
        start_history_flags(
            spark,
            topic,
            history,
            f"{folder}/out",
            f"{folder}/checkpoint",
            interval=None,
        )
    )
    return spark.read.schema(FLAG_SCHEMA).parquet(f"{folder}/out")
