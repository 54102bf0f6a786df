"""The `publish` and `replay` commands, and the `stream` command with one subcommand per stream."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.models.amounts import start_learning_amounts
from ledgerwind.readings import LOCAL_ZONE
from ledgerwind.sources.datasets import read_merged
from ledgerwind.sources.topics import open_topic
from ledgerwind.streaming import cross_check, jumps, ledgers, records, weather
from ledgerwind.streaming.runner import DEFAULT_TRIGGER_INTERVAL, await_queries

_TOPIC_HELP = "kafka://host:port/name or a folder"

# Streams that only require a topic, an output path and a checkpoint location.
_SIMPLE_STREAMS = {
    "payer-totals": (
        ledgers.start_payer_totals,
        "keep research totals per payer and year",
    ),
    "topic-health": (
        ledgers.start_topic_health,
        "keep counts of good and bad CSV lines per minute",
    ),
    "newest-records": (
        ledgers.start_newest_records,
        "keep the newest version of each record",
    ),
    "first-deliveries": (
        ledgers.start_first_deliveries,
        "store each distinct payload once",
    ),
    "learn-amounts": (start_learning_amounts, "keep a model of research payment sizes"),
    "moving-ranges": (
        weather.start_moving_ranges,
        "a moving hour of temperatures, every ten minutes",
    ),
    "feed-sessions": (
        weather.start_feed_sessions,
        "each location's unbroken runs of readings",
    ),
    "jump-alerts": (
        jumps.start_jump_alerts,
        "alerts for implausible temperature jumps",
    ),
}


def add_commands(subparsers) -> None:
    publish = subparsers.add_parser(
        "publish", help="publish text files to a topic, one message per line"
    )
    publish.add_argument("files", nargs="+")
    publish.add_argument("--topic", type=open_topic, required=True, help=_TOPIC_HELP)
    publish.set_defaults(
        run=lambda spark, args: records.publish_files(spark, args.files, args.topic)
    )

    replay = subparsers.add_parser(
        "replay", help="send CSV files through both topics into the ORC archive"
    )
    replay.add_argument("files", nargs="*")
    replay.add_argument("--topic", type=open_topic, required=True, help=_TOPIC_HELP)
    replay.add_argument("--to-topic", type=open_topic, required=True, help=_TOPIC_HELP)
    replay.add_argument("--header", required=True, metavar="PATH")
    replay.add_argument(
        "--output",
        required=True,
        help="the folder for the archive, the rejects and the checkpoints",
    )
    replay.set_defaults(run=_run_replay)

    stream = subparsers.add_parser("stream", help="run a stream")
    stream.set_defaults(run=_run_stream)
    stream_subparsers = stream.add_subparsers(
        dest="name", required=True, metavar="STREAM"
    )

    def add_stream(
        name: str, summary: str, start: Callable[..., object], *path_options: str
    ) -> ArgumentParser:
        parser = stream_subparsers.add_parser(name, help=summary)
        parser.add_argument("--topic", type=open_topic, required=True, help=_TOPIC_HELP)
        for option in (*path_options, "checkpoint"):
            parser.add_argument(f"--{option}", required=True, metavar="PATH")
        parser.add_argument(
            "--interval", default=DEFAULT_TRIGGER_INTERVAL, help="time between batches"
        )
        parser.add_argument(
            "--once",
            dest="interval",
            action="store_const",
            const=None,
            help="catch up, then stop",
        )
        parser.set_defaults(start=start)
        return parser

    csv_to_json = add_stream(
        "csv-to-json",
        "turn CSV lines into typed JSON on another topic",
        _start_csv_to_json,
        "header",
        "rejects",
    )
    csv_to_json.add_argument(
        "--to-topic", type=open_topic, required=True, help=_TOPIC_HELP
    )

    archive = add_stream(
        "archive",
        "archive JSON records as ORC by broker time",
        _start_archive,
        "header",
        "output",
    )
    archive.add_argument(
        "--grain", choices=records.ARCHIVE_PARTITIONS, default="minute"
    )
    archive.add_argument(
        "--header-names",
        action="store_true",
        help="spell the columns as the header does",
    )
    archive.add_argument(
        "--with-ids",
        action="store_true",
        help="keep the message ids, which add-archived needs",
    )

    hourly = add_stream(
        "hourly-average",
        "the mean temperature per location and hour",
        _start_hourly_average,
        "output",
    )
    hourly.add_argument("--zone", default=LOCAL_ZONE)
    hourly.add_argument("--lateness", default=weather.WATERMARK_DELAY)
    hourly.add_argument(
        "--offset",
        default="0 seconds",
        help="where windows start, after whole UTC hours",
    )

    add_stream(
        "observations",
        "publish landed weather responses to the topic",
        _start_observations,
        "responses",
    )
    add_stream(
        "compare-feeds",
        "the topic against landed responses, hour by hour",
        _start_feed_comparison,
        "responses",
        "output",
    )
    add_stream(
        "history-flags",
        "flag payments above their payer's history",
        _start_history_flags,
        "history",
        "output",
    )
    for name, (start, summary) in _SIMPLE_STREAMS.items():
        add_stream(name, summary, _make_stream_starter(start), "output")


def _run_replay(spark: SparkSession, args: Namespace) -> None:
    records.replay_into_archive(
        spark, args.files, args.topic, args.to_topic, args.header, args.output
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    await_queries(args.start(spark, args))


def _make_stream_starter(
    start: Callable[..., StreamingQuery],
) -> Callable[[SparkSession, Namespace], StreamingQuery]:
    return lambda spark, args: start(
        spark, args.topic, args.output, args.checkpoint, args.interval
    )


def _start_csv_to_json(spark: SparkSession, args: Namespace) -> StreamingQuery:
    paths = (args.header, args.rejects, args.checkpoint)
    return records.start_csv_to_json(
        spark, args.topic, args.to_topic, *paths, args.interval
    )


def _start_archive(spark: SparkSession, args: Namespace) -> StreamingQuery:
    partition_columns = records.ARCHIVE_PARTITIONS[
        : records.ARCHIVE_PARTITIONS.index(args.grain) + 1
    ]
    paths = (args.header, args.output, args.checkpoint)
    column_options = {"header_names": args.header_names, "with_ids": args.with_ids}
    return records.start_archive(
        spark, args.topic, *paths, args.interval, partition_columns, **column_options
    )


def _start_hourly_average(spark: SparkSession, args: Namespace) -> StreamingQuery:
    window_options = {
        "zone": args.zone,
        "lateness": args.lateness,
        "offset": args.offset,
    }
    return weather.start_hourly_average(
        spark, args.topic, args.output, args.checkpoint, args.interval, **window_options
    )


def _start_observations(spark: SparkSession, args: Namespace) -> StreamingQuery:
    return weather.start_observations(
        spark, args.responses, args.topic, args.checkpoint, args.interval
    )


def _start_feed_comparison(spark: SparkSession, args: Namespace) -> StreamingQuery:
    paths = (args.responses, args.output, args.checkpoint)
    return cross_check.start_compared_feeds(spark, args.topic, *paths, args.interval)


def _start_history_flags(spark: SparkSession, args: Namespace) -> StreamingQuery:
    history = read_merged(spark, args.history)
    return ledgers.start_history_flags(
        spark, args.topic, history, args.output, args.checkpoint, args.interval
    )
