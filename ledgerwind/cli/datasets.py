"""Commands that load CSV files and maintain stored datasets."""

from __future__ import annotations

import json
from argparse import Namespace
from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerwind.ingest import audits
from ledgerwind.ingest.config import read_config
from ledgerwind.ingest.configured import load_and_combine, run_config
from ledgerwind.ingest.incremental import start_incremental_loads
from ledgerwind.ingest.inferred import DEFAULT_OUTPUT_FILES, DATE_FIELDS, convert_csv
from ledgerwind.ingest.quarantine import DEFAULT_REPAIRS, reprocess
from ledgerwind.ingest.rejoin import rejoined_records
from ledgerwind.layouts import LAYOUTS, NAMED_LAYOUTS
from ledgerwind.maintenance.archived import backfill_and_report
from ledgerwind.maintenance.partitions import (
    compact_archive,
    compact_by_year,
    reload_year,
)
from ledgerwind.maintenance.refresh import CurrentPayments, FundingTotals
from ledgerwind.maintenance.versions import build_version_history, get_latest_versions
from ledgerwind.payments import PROGRAM_YEAR
from ledgerwind.sources.datasets import read_merged
from ledgerwind.sources.files import LINE, read_lines
from ledgerwind.sources.landing import LANDING_SCHEMA
from ledgerwind.sources.sinks import ROWS_PER_FILE, overwrite_json, overwrite_parquet
from ledgerwind.sources.storage import ensure_no_overlap, read_text
from ledgerwind.streaming.runner import await_queries

_CHECKS = {
    "lines": audits.failing_lines,
    "dates": audits.date_outcomes,
    "types": audits.field_types,
}


def add_commands(subparsers) -> None:
    load = subparsers.add_parser(
        "load", help="load CSV files as a JSON configuration says"
    )
    load.add_argument("config")
    load.set_defaults(run=_run_load)

    load_new = subparsers.add_parser(
        "load-new", help="load only the CSV files that earlier runs have not taken"
    )
    load_new.add_argument("config")
    load_new.add_argument(
        "--checkpoint", required=True, help="the folder that remembers the files taken"
    )
    load_new.add_argument(
        "--interval", help="keep running, and look for new files this often"
    )
    load_new.set_defaults(run=_run_incremental_load)

    rejoin = subparsers.add_parser(
        "rejoin", help="mend records that line breaks cut up, as CSV files to load"
    )
    rejoin.add_argument("source", help="a landing table, with one row per line")
    rejoin.add_argument("target", help="a new folder")
    rejoin.add_argument("--layout", choices=NAMED_LAYOUTS, required=True)
    rejoin.set_defaults(run=_run_rejoin)

    quarantine = subparsers.add_parser(
        "quarantine",
        help="put the bad lines of a data folder's landing tables in quarantine",
    )
    quarantine.add_argument("data_dir")
    quarantine.add_argument("quarantine")
    quarantine.set_defaults(
        run=lambda spark, args: audits.quarantine_landing_rejects(
            spark, args.data_dir, args.quarantine
        )
    )

    repair = subparsers.add_parser(
        "reprocess", help="repair quarantined lines and add them to their datasets"
    )
    repair.add_argument("quarantine")
    for dataset in LAYOUTS:
        repair.add_argument(
            f"--{dataset}",
            metavar="PATH",
            help=f"the {dataset} dataset, partitioned by year",
        )
    repair.add_argument(
        "--repairs",
        metavar="PATH",
        help="JSON: for each field, pairs of pattern and replacement",
    )
    repair.set_defaults(run=_run_reprocess)

    add_archived = subparsers.add_parser(
        "add-archived",
        help="add the archive's new versions to the research dataset, and report",
    )
    for option in ("archive", "dataset", "rejects", "report"):
        add_archived.add_argument(f"--{option}", required=True, metavar="PATH")
    add_archived.set_defaults(run=_run_add_archived)

    combine = subparsers.add_parser(
        "load-and-combine", help="load both datasets and report their combined funding"
    )
    combine.add_argument("general_config")
    combine.add_argument("research_config")
    combine.add_argument("--output", required=True, help="a folder, which is replaced")
    combine.set_defaults(run=_run_load_and_combine)

    reload = subparsers.add_parser(
        "reload", help="replace one program year from an entry of a configuration"
    )
    reload.add_argument("config")
    reload.add_argument("--entry", required=True)
    reload.add_argument("--year", type=int, required=True)
    reload.set_defaults(run=_run_reload)

    convert = subparsers.add_parser(
        "convert", help="convert CSV files to Parquet, inferring their types"
    )
    convert.add_argument("source")
    convert.add_argument("target")
    convert.add_argument("--date-fields", nargs="*", default=DATE_FIELDS)
    convert.add_argument(
        "--files",
        type=int,
        default=DEFAULT_OUTPUT_FILES,
        help="0 writes one file per task",
    )
    convert.set_defaults(run=_run_convert)

    check = subparsers.add_parser(
        "check", help="list bad lines, date repairs or field types of CSV files"
    )
    check.add_argument("what", choices=_CHECKS)
    check.add_argument("source")
    check.add_argument("target")
    check.add_argument("--layout", choices=NAMED_LAYOUTS, required=True)
    check.set_defaults(run=_run_check)

    compact = subparsers.add_parser(
        "compact", help="rewrite payment datasets as few even files per year"
    )
    compact.add_argument("sources", nargs="+")
    compact.add_argument("target")
    compact.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    compact.set_defaults(
        run=lambda spark, args: compact_by_year(
            spark, args.sources, args.target, args.rows_per_file
        )
    )

    archive = subparsers.add_parser(
        "compact-archive", help="rewrite the ORC archive by hour instead of by minute"
    )
    archive.add_argument("source")
    archive.add_argument("target")
    archive.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    archive.set_defaults(
        run=lambda spark, args: compact_archive(
            spark, args.source, args.target, args.rows_per_file
        )
    )

    latest = subparsers.add_parser(
        "latest", help="keep only the last published version of each record"
    )
    latest.add_argument("source")
    latest.add_argument("target")
    latest.set_defaults(run=_run_latest)

    history = subparsers.add_parser(
        "history", help="keep every version of each record with its period of validity"
    )
    history.add_argument("stored")
    history.add_argument("refresh")
    history.add_argument("target")
    history.set_defaults(run=_run_history)

    merge = subparsers.add_parser(
        "merge", help="merge a publication into a table of current payments"
    )
    merge.add_argument("publication")
    merge.add_argument("table")
    merge.add_argument("--totals", help="a table of funding totals to update as well")
    merge.set_defaults(run=_merge)


def _run_load(spark: SparkSession, args: Namespace) -> None:
    print(
        json.dumps(
            {
                name: asdict(counts)
                for name, counts in run_config(spark, args.config).items()
            }
        )
    )


def _run_incremental_load(spark: SparkSession, args: Namespace) -> None:
    await_queries(
        *start_incremental_loads(
            spark, read_config(spark, args.config), args.checkpoint, args.interval
        )
    )


def _run_rejoin(spark: SparkSession, args: Namespace) -> None:
    version = args.layout.rpartition("_")[2]
    lines = (
        spark.read.schema(LANDING_SCHEMA)
        .parquet(args.source)
        .filter(F.col("layout") == version)
    )
    rejoined_records(lines, NAMED_LAYOUTS[args.layout]).select(LINE).write.text(
        args.target
    )


def _run_reprocess(spark: SparkSession, args: Namespace) -> None:
    dataset_paths = {
        dataset: path for dataset in LAYOUTS if (path := getattr(args, dataset))
    }
    repairs = (
        json.loads(read_text(spark, args.repairs)) if args.repairs else DEFAULT_REPAIRS
    )
    reprocess(spark, args.quarantine, dataset_paths, repairs)


def _run_add_archived(spark: SparkSession, args: Namespace) -> None:
    backfill_and_report(spark, args.archive, args.dataset, args.rejects, args.report)


def _run_load_and_combine(spark: SparkSession, args: Namespace) -> None:
    load_and_combine(spark, args.general_config, args.research_config, args.output)


def _run_reload(spark: SparkSession, args: Namespace) -> None:
    loads_by_name = {load.name: load for load in read_config(spark, args.config)}
    if args.entry not in loads_by_name:
        raise SystemExit(f"{args.config} has no entry {args.entry!r}")
    print(
        json.dumps(
            {
                args.entry: asdict(
                    reload_year(spark, loads_by_name[args.entry], args.year)
                )
            }
        )
    )


def _run_convert(spark: SparkSession, args: Namespace) -> None:
    convert_csv(
        spark,
        args.source,
        args.target,
        date_fields=args.date_fields,
        files=args.files or None,
    )


def _run_check(spark: SparkSession, args: Namespace) -> None:
    ensure_no_overlap(spark, [args.source], args.target)
    findings = _CHECKS[args.what](
        read_lines(spark, args.source), NAMED_LAYOUTS[args.layout]
    )
    overwrite_json(findings, args.target, single_file=False)


def _run_latest(spark: SparkSession, args: Namespace) -> None:
    ensure_no_overlap(spark, [args.source], args.target)
    overwrite_parquet(
        get_latest_versions(read_merged(spark, args.source)),
        args.target,
        partition_by=[PROGRAM_YEAR],
    )


def _run_history(spark: SparkSession, args: Namespace) -> None:
    ensure_no_overlap(spark, [args.stored, args.refresh], args.target)
    overwrite_parquet(
        build_version_history(
            read_merged(spark, args.stored), read_merged(spark, args.refresh)
        ),
        args.target,
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    publication = read_merged(spark, args.publication)
    CurrentPayments(spark, args.table).merge(publication, origin=args.publication)
    if args.totals:
        FundingTotals(spark, args.totals).apply(publication)
