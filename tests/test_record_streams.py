"""Tests for topics and payment streams across restarts and crashes. The malformed messages are synthetic."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerwind.layouts import RESEARCH_MESSAGE
from ledgerwind.maintenance.partitions import compact_archive
from ledgerwind.payments import AMOUNT
from ledgerwind.session import job_defaults
from ledgerwind.sources.topics import FolderTopic
from ledgerwind.streaming import ledgers, records
from ledgerwind.streaming.runner import start_append_stream, await_queries
from tests.rows import (
    make_csv_line,
    list_data_files,
    parse_timestamp,
    make_json_record,
    collect_sorted_rows,
)


@pytest.fixture
def header(tmp_path):
    (tmp_path / "header.csv").write_text(RESEARCH_MESSAGE.header + "\r\n")
    return str(tmp_path / "header.csv")


def make_research_line(**values):
    return make_csv_line("research_v2", **values)


def run_with_restart_and_crash(feed, first_batch, second_batch, start_stream, *inputs):
    """Run a stream over two batches, replay the last to simulate a crash, then restart it with no new data."""
    feed.send(*first_batch, at="2019-12-31T23:59:59.999")
    feed.run(start_stream, *inputs)
    feed.send(*second_batch, at="2020-01-01T00:00")
    feed.run(start_stream, *inputs)
    feed.forget_last_commit()
    for _ in range(2):
        feed.run(start_stream, *inputs)


def test_csv_to_json(spark, feed, header, tmp_path):
    json_topic = FolderTopic(str(tmp_path / "typed"))
    first_batch = [
        RESEARCH_MESSAGE.header,
        None,
        make_research_line(
            record_id=1, amount="1,000.5", paid_on="25-3-2016", payer='é, "x" \\'
        ),
    ]
    run_with_restart_and_crash(
        feed,
        first_batch,
        ["short", make_research_line(record_id=2)],
        records.start_csv_to_json,
        json_topic,
        header,
    )

    first_record, second_record = sorted(
        (
            json.loads(payload)
            for payload, in collect_sorted_rows(json_topic.read(spark), "payload")
        ),
        key=len,
        reverse=True,
    )
    assert tuple(first_record) == RESEARCH_MESSAGE.fields
    assert [value for value in first_record.values() if value] == [
        "NEW",
        'é, "x" \\',
        1000.5,
        "2016-03-25T00:00:00.000Z",
        "1",
    ]
    assert (len(second_record), second_record["Record_ID"]) == (174, "2")
    assert collect_sorted_rows(
        spark.read.parquet(feed.output), "message_id", "line_text", "reject_reason"
    ) == [(4, "short", "field_count")]


@pytest.mark.parametrize("stopped_at", ["/typed/", "/output/"])
def test_records_and_rejects_are_written_from_single_read_after_crash(
    spark, feed, header, tmp_path, stop_before, stopped_at
):
    json_topic = FolderTopic(str(tmp_path / "typed"))
    feed.send(make_research_line(record_id=1), "short")
    with stop_before("move", stopped_at):
        feed.run(records.start_csv_to_json, json_topic, header)
    query = records.start_csv_to_json(
        spark,
        feed.topic,
        json_topic,
        header,
        feed.output,
        feed.checkpoint,
        interval=None,
    )
    await_queries(query)
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2
    assert (
        json_topic.read(spark).count(),
        collect_sorted_rows(spark.read.parquet(feed.output), "line_text"),
    ) == (1, [("short",)])


def test_archive_can_preserve_header_column_names(spark, feed, header):
    feed.send(make_json_record(payer="a"))
    feed.run(records.start_archive, header, header_names=True)
    assert set(RESEARCH_MESSAGE.fields) < set(spark.read.orc(feed.output).columns)
    archive_df = records.read_archive(spark, feed.output, header_names=True)
    assert collect_sorted_rows(
        archive_df, RESEARCH_MESSAGE.header_names["payer_name"]
    ) == [("a",)]


def test_archive_partitioning_and_compaction(spark, feed, header, tmp_path):
    message = make_json_record(record_id="1", amount=2.5)
    run_with_restart_and_crash(
        feed, [message, message[:-1]], [message, None], records.start_archive, header
    )
    expected = [(2019, 59, None), (2019, 59, "1"), (2020, 0, None), (2020, 0, "1")]
    assert (
        collect_sorted_rows(
            records.read_archive(spark, feed.output), "year", "minute", "record_id"
        )
        == expected
    )
    assert Path(feed.output, "year=2019/month=12/day=31/hour=23/minute=59").is_dir()

    for _ in range(2):
        hourly_df = compact_archive(spark, feed.output, str(tmp_path / "hourly"))
    assert collect_sorted_rows(hourly_df, "year", "minute", "record_id") == expected
    assert len(hourly_df.columns) == 176 + 1 + 5
    assert [
        file.parent.name for file in list_data_files(tmp_path / "hourly", "orc")
    ] == ["hour=23", "hour=0"]


def test_payer_totals(spark, feed):
    first_batch = [
        make_json_record(payer="a", amount=0.1),
        make_json_record(payer="b", amount=5),
        make_json_record(amount="withheld"),
    ]
    run_with_restart_and_crash(
        feed,
        first_batch,
        [make_json_record(payer="a", amount=0.2), "{}", "{"],
        ledgers.start_payer_totals,
    )
    totals_df = ledgers.payer_totals_table(spark, feed.output).read()
    assert collect_sorted_rows(totals_df, "payer", "n_messages", "total") == [
        (None, 2, None),
        ("a", 2, Decimal("0.3")),
        ("b", 1, 5),
    ]


def test_topic_health_counts_late_messages(spark, feed):
    run_with_restart_and_crash(
        feed, ["", "short"], [make_research_line()], ledgers.start_topic_health
    )
    feed.send(make_research_line(paid_on="1/1/1999"), at="2019-12-31T23:59")
    feed.run(ledgers.start_topic_health)
    assert collect_sorted_rows(
        ledgers.topic_health_table(spark, feed.output).read()
    ) == [
        (parse_timestamp("2019-12-31T23:59"), 1, 1, 1, 1),
        (parse_timestamp("2020-01-01T00:00"), 0, 0, 1, 0),
    ]


def test_late_arriving_old_version_does_not_overwrite_latest(spark, feed):
    def make_versions(amount, *publication_dates):
        return [
            make_json_record(record_id=str(n), published=date, amount=amount)
            for n, date in enumerate(publication_dates)
        ]

    first_batch = make_versions(
        1, "01/15/2018", "06/25/2017", "06/25/2017", "06/25/2017"
    )
    second_batch = make_versions(2, "06/25/2017", "01/15/2018", "06/25/2017", "soon")
    run_with_restart_and_crash(
        feed, first_batch, second_batch, ledgers.start_newest_records
    )
    latest_df = ledgers.latest_records_table(spark, feed.output).read()
    assert collect_sorted_rows(latest_df, "record_id", AMOUNT) == [
        ("0", 1),
        ("1", 2),
        ("2", 2),
        ("3", 1),
    ]
    assert set(RESEARCH_MESSAGE.columns) < set(latest_df.columns)


def test_redeliveries_are_deduplicated_across_restarts(spark, feed):
    message_1 = make_json_record(record_id="1")
    message_2 = make_json_record(record_id="2")
    run_with_restart_and_crash(
        feed,
        [message_1] * 200 + [None],
        [message_1, message_1 + " ", message_2, message_2[:-1]],
        ledgers.start_first_deliveries,
    )
    feed.send(message_1, message_2, at="2030-01-01")
    feed.run(ledgers.start_first_deliveries)
    assert collect_sorted_rows(spark.read.parquet(feed.output), "record_id") == [
        ("1",),
        ("1",),
        ("2",),
    ]


def test_history_flags(spark, feed, payments, without_broadcasts):
    history_df = payments(
        [{"payer_id": "1", "amount": 10}, {"payer_id": "2", "amount": None}],
        "research_v2",
    )
    first_batch = [make_json_record(payer_id="1", amount=amount) for amount in (10, 99)]
    second_batch = [
        make_json_record(payer_id=payer, amount=10.005) for payer in ("1", "2", "")
    ]
    run_with_restart_and_crash(
        feed, first_batch, second_batch, ledgers.start_history_flags, history_df
    )
    flags = collect_sorted_rows(
        spark.read.parquet(feed.output), "message_id", "stored_max", "reason"
    )
    assert flags == [
        (2, 10, "above_history"),
        (3, 10, "above_history"),
        (4, None, "no_history"),
    ]


def test_history_flags_distribute_skewed_payer_across_tasks(
    spark, feed, payments, without_broadcasts
):
    feed.send(*[make_json_record(payer_id="1", amount=99)] * 2000)
    with job_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        feed.run(
            ledgers.start_history_flags,
            payments([{"payer_id": "1", "amount": 10}], "research_v2"),
        )
    rows_per_task = [
        pq.read_metadata(file).num_rows for file in list_data_files(feed.output)
    ]
    assert sum(rows_per_task) == 2000 and max(rows_per_task) < 700


def test_running_stream_processes_new_messages(spark, feed):
    query = ledgers.start_payer_totals(
        spark, feed.topic, feed.output, feed.checkpoint, interval="100 milliseconds"
    )
    try:
        for sent_count in (1, 2):
            feed.send(make_json_record(payer="a", amount=1))
            query.processAllAvailable()
            assert collect_sorted_rows(
                ledgers.payer_totals_table(spark, feed.output).read(), "n_messages"
            ) == [(sent_count,)]
    finally:
        query.stop()


def test_query_failure_stops_other_awaited_queries(spark, feed, tmp_path):
    feed.send("x")
    messages_df = feed.topic.stream(spark)
    healthy_query, failing_query = (
        start_append_stream(
            df, str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")
        )
        for name, df in (
            ("healthy", messages_df),
            (
                "failing",
                messages_df.filter(F.assert_true(F.col("message_id") < 0).isNull()),
            ),
        )
    )
    with pytest.raises(StreamingQueryException):
        await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive
