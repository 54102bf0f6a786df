"""The `report` command, with one subcommand per report."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.maintenance import versions
from ledgerwind.maintenance.refresh import CurrentPayments
from ledgerwind.models import forecast, linkage
from ledgerwind.operators.reshape import union_aligned
from ledgerwind.plans import (
    anomalies,
    estimates,
    funding,
    payers,
    physicians,
    products,
    profiles,
    research,
    temperatures,
)
from ledgerwind.readings import complete_readings, readings_in_messages
from ledgerwind.sources.datasets import read_by_layout, read_merged, read_unioned
from ledgerwind.sources.topics import open_topic


@dataclass(frozen=True)
class Report:
    """A report definition: its compute function, ordered inputs, option types and optional reader."""

    compute: Callable[..., DataFrame]
    inputs: Sequence[str] = ("general",)
    options: Mapping[str, type] = field(default_factory=dict)
    read: Callable[..., object] | None = None


def _read_current(spark: SparkSession, *paths: str) -> DataFrame:
    return union_aligned(CurrentPayments(spark, path).read() for path in paths)


def _from_topics(decode: Callable[[DataFrame], DataFrame]) -> Callable[..., DataFrame]:
    return lambda spark, *addresses: decode(
        union_aligned(open_topic(address).read(spark) for address in addresses)
    )


_READERS = {"merge": read_merged, "union": read_unioned, "current": _read_current}
_GENERAL_AND_RESEARCH_INPUTS = ("general", "research")
_RESEARCH_INPUTS = ("research",)
_TOPIC_INPUTS = ("topic",)

REPORTS = {
    "payer-specialty": Report(funding.payer_specialty_funding, options={"year": int}),
    "payer-hospital": Report(funding.payer_hospital_funding, options={"year": int}),
    "top-specialty-state": Report(
        funding.top_specialty_states, options={"year": int, "k": int}
    ),
    "concentrated": Report(funding.concentrated_funding, options={"threshold": float}),
    "monthly-shares": Report(funding.monthly_shares),
    "combined": Report(funding.combined_funding, _GENERAL_AND_RESEARCH_INPUTS),
    "hospitals": Report(
        funding.hospitals_side_by_side,
        _GENERAL_AND_RESEARCH_INPUTS,
        read=read_by_layout,
    ),
    "research-teams": Report(funding.team_funding, _RESEARCH_INPUTS),
    "specialty-by-year": Report(funding.specialty_by_year, _RESEARCH_INPUTS),
    "specialty-rollup": Report(physicians.specialty_rollup),
    "physician-directory": Report(physicians.current_details, read=read_by_layout),
    "physician-profiles": Report(
        physicians.funding_profiles, _GENERAL_AND_RESEARCH_INPUTS
    ),
    "top-physicians": Report(physicians.best_paid_physicians, options={"k": int}),
    "trailing-funding": Report(physicians.trailing_funding, options={"days": int}),
    "unidentified-physicians": Report(
        linkage.link_payments, options={"min_score": float}, read=read_by_layout
    ),
    "year-over-year": Report(payers.year_over_year),
    "payer-concentration": Report(payers.concentration),
    "payer-families": Report(payers.families),
    "payer-overlap": Report(payers.shared_physicians, options={"threshold": float}),
    "payer-reach": Report(estimates.physician_reach, options={"summaries": str}),
    "product-slots": Report(products.product_slots, read=read_by_layout),
    "product-funding": Report(products.funding_by_product),
    "product-bundles": Report(
        products.bundles, options={"min_payments": int, "min_support": float}
    ),
    "frequent-products": Report(estimates.frequent_products, options={"share": float}),
    "investigator-funding": Report(research.funding_by_investigator, _RESEARCH_INPUTS),
    "investigator-networks": Report(research.networks, _RESEARCH_INPUTS),
    "investigator-influence": Report(
        research.influence, _RESEARCH_INPUTS, {"iterations": int}
    ),
    "studies": Report(research.study_summaries, _RESEARCH_INPUTS),
    "sponsor-payments": Report(
        research.sponsor_payments, _GENERAL_AND_RESEARCH_INPUTS, {"days_before": int}
    ),
    "double-reports": Report(anomalies.double_reports),
    "reversals": Report(anomalies.reversals_with_originals, read=read_by_layout),
    "outliers": Report(anomalies.outliers, options={"spreads": int}),
    "audit-sample": Report(anomalies.sample_per_payer, options={"k": int, "seed": int}),
    "amount-quantiles": Report(estimates.amount_quantiles),
    "column-profile": Report(profiles.column_profile, ("dataset",)),
    "field-changes": Report(versions.field_changes, ("stored", "refresh")),
    "restatements": Report(versions.restatements, ("stored", "refresh")),
    "reading-lateness": Report(
        temperatures.lateness, _TOPIC_INPUTS, read=_from_topics(readings_in_messages)
    ),
    "feeder-clocks": Report(
        temperatures.clock_errors,
        _TOPIC_INPUTS,
        {"tolerance_seconds": int},
        _from_topics(readings_in_messages),
    ),
    "daily-temperatures": Report(
        temperatures.daily_summary,
        _TOPIC_INPUTS,
        {"zone": str},
        _from_topics(readings_in_messages),
    ),
    "hourly-temperatures": Report(
        temperatures.regular_hours,
        _TOPIC_INPUTS,
        {"longest_gap": int},
        _from_topics(complete_readings),
    ),
    "forecast-backtest": Report(
        forecast.backtest,
        _TOPIC_INPUTS,
        {"test_hours": int},
        _from_topics(complete_readings),
    ),
}


def add_commands(subparsers) -> None:
    command = subparsers.add_parser(
        "report", help="compute a report and write it as JSON lines"
    )
    command.set_defaults(run=_run_report)
    report_subparsers = command.add_subparsers(
        dest="name", required=True, metavar="REPORT"
    )
    for name, report in REPORTS.items():
        description = inspect.getdoc(report.compute) or ""
        parser = report_subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for input_name in report.inputs:
            parser.add_argument(
                f"--{input_name}", nargs="+", required=True, metavar="PATH"
            )
        parser.add_argument(
            "--output", required=True, help="a folder, which is replaced"
        )
        parser.add_argument(
            "--many-files",
            action="store_true",
            help="write in parallel instead of to one file",
        )
        for option, option_type in report.options.items():
            parser.add_argument(f"--{option.replace('_', '-')}", type=option_type)
        if report.read is None:
            read_help = "merge the files' schemas, union the datasets by name, or read tables kept by the merge command"
            parser.add_argument(
                "--read", choices=_READERS, default="merge", help=read_help
            )


def _run_report(spark: SparkSession, args: Namespace) -> None:
    report, arg_values = REPORTS[args.name], vars(args)
    funding.run_report(
        spark,
        report.compute,
        [arg_values[input_name] for input_name in report.inputs],
        args.output,
        read=report.read or _READERS[args.read],
        single_file=not args.many_files,
        **{
            option: arg_values[option]
            for option in report.options
            if arg_values[option] is not None
        },
    )
