"""Tests for late data, window boundaries and restarts in the temperature streams."""

import json

import pytest

from ledgerwind.streaming import cross_check, jumps, weather
from tests.rows import (
    RESPONSE_SCHEMA,
    list_data_files,
    parse_timestamp,
    make_reading,
    make_response,
    collect_sorted_rows,
    make_arrow_table,
    write,
)


def local_timestamp(day, time):
    return f"2024-01-0{day}T{time}+05:30"


def utc_timestamp(time):
    return f"2024-01-01T{time}"


def test_hourly_average_handles_late_readings_and_local_midnight(spark, feed):
    def process_readings(*readings):
        feed.send(
            *(
                make_reading("a", local_timestamp(day, time), temp)
                for day, time, temp in readings
            )
        )
        feed.run(weather.start_hourly_average)
        return collect_sorted_rows(
            weather.read_hourly_averages(spark, feed.output),
            "start_time",
            "day",
            "avg_temp_c",
        )

    midnight_rows = [
        (parse_timestamp(local_timestamp(1, "23:30")), 1, 21.0),
        (parse_timestamp(local_timestamp(1, "23:30")), 2, 30.0),
    ]
    assert process_readings((1, "23:40", 20), (2, "00:10", 30), (2, "00:35", 10)) == []
    assert process_readings((1, "23:45", 22), (2, "00:39:59", 11)) == []
    assert process_readings((2, "00:40", 12)) == midnight_rows
    assert process_readings((1, "23:50", 99)) == midnight_rows
    finalized_rows = process_readings((2, "04:00", 0))
    assert finalized_rows == [
        *midnight_rows,
        (parse_timestamp(local_timestamp(2, "00:30")), 2, 11.0),
    ]

    files = list_data_files(feed.output, "json")
    feed.forget_last_commit()
    for _ in range(2):
        feed.run(weather.start_hourly_average)
    assert list_data_files(feed.output, "json") == files
    assert files[0].parts[-4:-1] == ("year=2024", "month=1", "day=1")
    assert (
        json.loads(files[0].read_text())["start_time"]
        == "2024-01-01T23:30:00.000+05:30"
    )


def test_offset_aligns_windows_with_local_hours(spark, feed):
    feed.send(
        make_reading("a", local_timestamp(1, "23:01"), 1),
        make_reading("a", local_timestamp(1, "23:59"), 3),
        make_reading("a", local_timestamp(2, "00:10"), 9),
    )
    feed.run(weather.start_hourly_average, offset="30 minutes")
    averages_df = weather.read_hourly_averages(spark, feed.output)
    assert collect_sorted_rows(averages_df, "start_time", "avg_temp_c") == [
        (parse_timestamp(local_timestamp(1, "23:00")), 2.0)
    ]


def test_sliding_window_is_written_once_across_restarts(spark, feed):
    for time, temp in (("10:05", 1), ("10:09:59", 3), ("10:20", 8), ("10:30", 9)):
        feed.send(make_reading("a", utc_timestamp(time), temp))
        feed.run(weather.start_moving_ranges)
    assert collect_sorted_rows(
        spark.read.parquet(feed.output), "end_time", "n_readings", "avg_temp_c"
    ) == [
        (parse_timestamp(utc_timestamp("10:10")), 2, 2.0),
        (parse_timestamp(utc_timestamp("10:20")), 2, 2.0),
    ]


def test_open_session_windows_persist_and_merge_across_restarts(spark, feed):
    for times in (["10:00", "10:15"], ["10:08", "10:25"], ["10:35:01", "10:45"]):
        feed.send(*(make_reading("a", utc_timestamp(time), 1) for time in times))
        feed.run(weather.start_feed_sessions)
    assert collect_sorted_rows(spark.read.parquet(feed.output)) == [
        (
            "a",
            parse_timestamp(utc_timestamp("10:00")),
            parse_timestamp(utc_timestamp("10:25")),
            4,
        )
    ]


def test_jump_alerts_use_event_time_order_across_restarts_and_crashes(spark, feed):
    def process_readings(*readings):
        feed.send(
            *(
                make_reading(location, utc_timestamp(time), temp)
                for location, time, temp in readings
            )
        )
        feed.run(jumps.start_jump_alerts)
        return collect_sorted_rows(
            jumps.read_alerts(spark, feed.output),
            "location",
            "temp_c",
            "previous_temp_c",
        )

    assert (
        process_readings(
            ("a", "10:00", 10),
            ("a", "10:08", 30),
            ("b", "10:00", 10),
            ("clock", "10:11", 0),
        )
        == []
    )
    # The 10:04 reading arrives after 10:08 but is within the watermark; 09:59 is dropped as late data.
    assert process_readings(
        ("a", "10:04", 20),
        ("a", "09:59", 99),
        ("b", "10:10:01", 30),
        ("clock", "10:17:59", 0),
    ) == [("a", 20, 10)]
    feed.forget_last_commit()
    assert process_readings(("clock", "10:18", 0)) == [("a", 20, 10), ("a", 30, 20)]
    assert process_readings(("clock", "11:00", 0)) == [("a", 20, 10), ("a", 30, 20)]
    state_rows = collect_sorted_rows(
        spark.read.parquet(f"{feed.checkpoint}/carried/1"), "location", "event_time"
    )
    expected_state = [
        ("a", "10:08"),
        ("b", "10:10:01"),
        ("clock", "10:18"),
        ("clock", "11:00"),
    ]
    assert state_rows == [
        (location, parse_timestamp(utc_timestamp(time)))
        for location, time in expected_state
    ]


def test_hourly_window_waits_for_slower_feed_and_recovers_after_restart(
    spark, feed, tmp_path
):
    def write_response(time, temp):
        return write(
            make_arrow_table(
                [(1, "a", parse_timestamp(utc_timestamp(time)), make_response(temp))],
                RESPONSE_SCHEMA,
            ),
            tmp_path / "responses",
        )

    def read_output_rows():
        return collect_sorted_rows(cross_check.read_feed_comparison(spark, feed.output))

    hour_10_row = ("a", parse_timestamp(utc_timestamp("10:00")), 1, 2, 10.0, 12.0)
    hour_11_row = ("a", parse_timestamp(utc_timestamp("11:00")), 1, 1, 20.0, 21.0)
    feed.send(
        make_reading("a", utc_timestamp("10:30"), 10),
        make_reading("a", utc_timestamp("11:30"), 20),
        make_reading("a", utc_timestamp("15:00"), 0),
    )
    responses_path = write_response("10:15", 11)
    paths = responses_path, feed.output, feed.checkpoint
    query = cross_check.start_compared_feeds(
        spark, feed.topic, *paths, "100 milliseconds"
    )
    try:
        for time, temp, expected in (("10:45", "13", []), ("11:10", 21, [hour_10_row])):
            write_response(time, temp)
            query.processAllAvailable()
            assert read_output_rows() == expected
    finally:
        query.stop()

    write_response("12:10", 0)
    for _ in range(2):
        feed.run(cross_check.start_compared_feeds, responses_path)
        assert read_output_rows() == [hour_10_row, hour_11_row]


@pytest.mark.parametrize(
    "ahead, behind", [("topic", "responses"), ("responses", "topic")]
)
def test_window_closes_when_leading_feed_is_idle_after_restart(
    spark, feed, tmp_path, ahead, behind
):
    def process_readings(*readings):
        for source, time in readings:
            if source == "topic":
                feed.send(make_reading("a", utc_timestamp(time), 1))
            else:
                write(
                    make_arrow_table(
                        [
                            (
                                1,
                                "a",
                                parse_timestamp(utc_timestamp(time)),
                                make_response(1),
                            )
                        ],
                        RESPONSE_SCHEMA,
                    ),
                    tmp_path / "responses",
                )
        feed.run(cross_check.start_compared_feeds, str(tmp_path / "responses"))
        return collect_sorted_rows(cross_check.read_feed_comparison(spark, feed.output))

    expected_rows = [("a", parse_timestamp(utc_timestamp("10:00")), 1, 1, 1.0, 1.0)]
    assert process_readings((ahead, "10:30"), (ahead, "15:00"), (behind, "10:15")) == []
    assert process_readings((behind, "14:00")) == expected_rows
    feed.forget_last_commit()
    assert process_readings((ahead, "10:31"), (behind, "10:16")) == expected_rows
