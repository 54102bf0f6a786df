"""Physician segmentation by payment count, total amount and number of payers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.text import all_non_empty
from ledgerwind.payments import select_fields
from ledgerwind.sources import storage
from ledgerwind.sources.datasets import read_general
from ledgerwind.workspace import materialize, create_temp_folder, scratch_folder

MEASURES = ("n_payments", "total", "n_payers")


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for the log-transformed `MEASURES`, and the cluster centres in standardised space."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]]

    def save(self, spark: SparkSession, path: str) -> None:
        storage.create_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmentation:
        return cls(**json.loads(storage.read_text(spark, path)))

    def assign(self, activity: DataFrame) -> DataFrame:
        """Add a `segment` column with the index of the nearest cluster centre."""
        features = _standardise_measures(self.means, self.deviations)
        distances = F.array(
            *(
                sum((x - c) * (x - c) for x, c in zip(features, centre))
                for centre in self.centres
            )
        )
        nearest_index = F.array_position("_distances", F.array_min("_distances")) - 1
        with_distances = activity.withColumn("_distances", distances)
        return with_distances.withColumn("segment", nearest_index.cast("int")).drop(
            "_distances"
        )


def physician_activity(general_payments: DataFrame) -> DataFrame:
    """Aggregate the `MEASURES` per physician, using only positive payments with a payer id."""
    return (
        select_fields(general_payments, "physician_id", "payer_id", "amount")
        .filter(all_non_empty("physician_id", "payer_id") & (F.col("amount") > 0))
        .groupBy("physician_id")
        .agg(
            F.count("*").alias("n_payments"),
            F.sum("amount").cast("double").alias("total"),
            F.count_distinct("payer_id").alias("n_payers"),
        )
    )


def fit_segmentation(activity: DataFrame, k: int = 5, seed: int = 0) -> Segmentation:
    """Fit `k` segments with k-means, numbered in ascending order of total amount paid.

    Physicians with identical measures are collapsed into one point, weighted by their count. With
    fewer than `k` distinct points, each point becomes its own segment.
    """
    log_measures = [F.ln(measure) for measure in MEASURES]
    means, stddevs = activity.select(
        F.array(*map(F.avg, log_measures)), F.array(*map(F.stddev_pop, log_measures))
    ).first()
    if not any(stddevs):
        origin = [0.0] * len(MEASURES)
        return Segmentation(origin, origin, [origin])

    features = array_to_vector(F.array(*_standardise_measures(means, stddevs)))
    points = (
        activity.groupBy(*MEASURES).count().select(features.alias("features"), "count")
    )
    with scratch_folder(activity.sparkSession, "segments") as scratch_dir:
        points = materialize(points, "points", scratch_dir)
        # Within-cluster distances can be of any scale, so use a near-zero convergence tolerance.
        k_means = KMeans(
            k=min(k, points.count()),
            seed=seed,
            weightCol="count",
            initSteps=k,
            maxIter=100,
            tol=1e-12,
        )
        centres = k_means.fit(points).clusterCenters()
    sorted_centres = sorted(centres, key=lambda centre: centre[MEASURES.index("total")])
    return Segmentation(means, stddevs, [centre.tolist() for centre in sorted_centres])


def _standardise_measures(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (F.ln(measure) - mean) * (1 / stddev if stddev else 0.0)
        for measure, mean, stddev in zip(MEASURES, means, stddevs)
    ]


def physician_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the physicians in the general payments into five segments, and save the fitted model."""
    activity = materialize(
        physician_activity(read_general(spark, data_dir)), "activity"
    )
    segmentation = fit_segmentation(activity)
    segmentation.save(
        spark, f"{create_temp_folder(spark, 'segments')}/segmentation.json"
    )
    return segmentation.assign(activity)
