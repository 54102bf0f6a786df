"""The `train` and `score` commands."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.models import amounts, classifiers
from ledgerwind.models.segments import (
    Segmentation,
    fit_segmentation,
    physician_activity,
)
from ledgerwind.sources.datasets import read_merged
from ledgerwind.sources.sinks import overwrite_parquet
from ledgerwind.sources.storage import ensure_no_overlap
from ledgerwind.workspace import materialize


def _train_segments(payments: DataFrame, path: str) -> None:
    fit_segmentation(materialize(physician_activity(payments), "activity")).save(
        payments.sparkSession, path
    )


def _assign_segments(payments: DataFrame, path: str) -> DataFrame:
    return Segmentation.load(payments.sparkSession, path).assign(
        physician_activity(payments)
    )


_TRAINERS = {
    "nature": classifiers.train_nature_model,
    "disputes": classifiers.train_dispute_model,
    "segments": _train_segments,
}
_SCORERS = {
    "nature": classifiers.predict_natures,
    "disputes": classifiers.score_disputes,
    "segments": _assign_segments,
    "amounts": amounts.predict_amounts,
}


def add_commands(subparsers) -> None:
    train = subparsers.add_parser("train", help="learn a model from stored payments")
    train.add_argument("kind", choices=_TRAINERS)
    train.add_argument("--payments", nargs="+", required=True, metavar="PATH")
    train.add_argument(
        "--model", required=True, help="where to save it; must not exist yet"
    )
    train.set_defaults(
        run=lambda spark, args: _TRAINERS[args.kind](
            read_merged(spark, *args.payments), args.model
        )
    )

    score = subparsers.add_parser(
        "score", help="apply a saved model to stored payments"
    )
    score.add_argument("kind", choices=_SCORERS)
    score.add_argument("--payments", nargs="+", required=True, metavar="PATH")
    score.add_argument("--model", required=True)
    score.add_argument(
        "--output", required=True, help="a Parquet folder, which is replaced"
    )
    score.set_defaults(run=_run_score)


def _run_score(spark: SparkSession, args: Namespace) -> None:
    ensure_no_overlap(spark, [*args.payments, args.model], args.output)
    overwrite_parquet(
        _SCORERS[args.kind](read_merged(spark, *args.payments), args.model), args.output
    )
