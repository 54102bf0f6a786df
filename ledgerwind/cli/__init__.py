"""Command-line interface. Each module registers its subcommands with a `run(spark, args)` handler."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerwind.cli import datasets, learning, reports, streams
from ledgerwind.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ledgerwind", description="Jobs for payment records and temperature feeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for module in (datasets, reports, streams, learning):
        module.add_commands(subparsers)
    args = parser.parse_args(argv)
    args.run(spark or build_session(f"ledgerwind {args.command}"), args)
