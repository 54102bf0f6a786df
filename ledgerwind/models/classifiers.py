"""Classifiers for general payments: nature of payment and dispute risk.

All features are categorical, so identical training rows are aggregated and weighted by their count. The
payments are scanned once, and the solver iterates over a table that barely grows with the input size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.text import empty_to_null, all_non_empty, null_to_empty
from ledgerwind.payments import PUBLICATION, field
from ledgerwind.sources.datasets import read_table
from ledgerwind.workspace import materialize, create_temp_folder


def _amount_bucket(buckets_per_log_unit: int) -> Column:
    amount = field("amount").cast("double")
    return F.signum(amount).cast("int") * F.ceil(
        F.log1p(F.abs(amount)) * buckets_per_log_unit
    )


def _shared_features() -> dict[str, Column]:
    return {
        "form": field("form"),
        "recipient_type": field("recipient_type"),
        "ownership": F.col("physician_ownership_indicator"),
        "third_party": F.col("third_party_payment_recipient_indicator"),
        "in_instalments": F.col("number_of_payments").try_cast("int") > 1,
    }


def _nature_features() -> dict[str, Column]:
    """Return the nature-of-payment features. Travel fields are excluded because they would leak the label."""
    amount = field("amount")
    return {
        **_shared_features(),
        "size_class": _amount_bucket(3),
        "roundness": F.when(amount % 50 == 0, "fifties")
        .when(amount % 1 == 0, "dollars")
        .otherwise("cents"),
        "charity": F.col("charity_indicator"),
        "has_note": all_non_empty("contextual_information"),
    }


def _dispute_features() -> dict[str, Column]:
    return {
        **_shared_features(),
        "size_class": _amount_bucket(1),
        "kind": field("nature"),
        "payer_id": F.col("payer_id"),
    }


def _dispute_label() -> Column:
    status = F.col("dispute_status_for_publication")
    return F.when(status.isin("Yes", "No"), status == "Yes")


def train_nature_model(payments: DataFrame, path: str) -> None:
    """Train the nature-of-payment classifier on labelled rows and save it to `path`."""
    features = _nature_features()
    training_df, n_rows = _build_training_examples(
        payments, features, empty_to_null(field("nature")).alias("answer")
    )
    stages = [
        StringIndexer(inputCol="answer", outputCol="label"),
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=1 << 11
        ),
        _build_logistic_regression("multinomial", penalty=1 / n_rows),
    ]
    Pipeline(stages=stages).fit(training_df).save(path)


def predict_natures(payments: DataFrame, path: str) -> DataFrame:
    """Return the reported and predicted nature of each record version, using the model at `path`."""
    model = PipelineModel.load(path)
    scored_df = model.transform(
        _select_version_features(
            payments, _nature_features(), field("nature").alias("nature")
        )
    )
    predicted_label = F.get(
        F.lit(model.stages[0].labels), F.col("prediction").cast("int")
    )
    return scored_df.select(
        "record_id", "published", "nature", predicted_label.alias("predicted_nature")
    )


def train_dispute_model(payments: DataFrame, path: str) -> None:
    """Train the dispute classifier on rows with a Yes or No dispute status and save it to `path`."""
    features = _dispute_features()
    training_df, n_rows = _build_training_examples(
        payments, features, _dispute_label().cast("double").alias("label")
    )
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=1 << 15
        ),
        _build_logistic_regression("binomial", penalty=2 / n_rows),
    ]
    Pipeline(stages=stages).fit(training_df).save(path)


def score_disputes(payments: DataFrame, path: str) -> DataFrame:
    """Return the `disputed` label and predicted `risk` of each record version, using the model at `path`."""
    scored_df = PipelineModel.load(path).transform(
        _select_version_features(
            payments, _dispute_features(), _dispute_label().alias("disputed")
        )
    )
    return scored_df.select(
        "record_id",
        "published",
        "disputed",
        vector_to_array("probability")[1].alias("risk"),
    )


def _to_categorical(features: Mapping[str, Column]) -> list[Column]:
    return [
        null_to_empty(feature.cast("string")).alias(name)
        for name, feature in features.items()
    ]


def _select_version_features(
    payments: DataFrame, features: Mapping[str, Column], label: Column
) -> DataFrame:
    version_keys = ["record_id", F.col(PUBLICATION).alias("published")]
    return payments.select(*version_keys, label, *_to_categorical(features)).distinct()


def _build_training_examples(
    payments: DataFrame, features: Mapping[str, Column], label: Column
) -> tuple[DataFrame, int]:
    """Return the distinct labelled examples with their `count`, and the total number of labelled rows."""
    training_df = materialize(
        payments.groupBy(label, *_to_categorical(features)).count().dropna(), "examples"
    )
    n_rows = training_df.agg(F.sum("count")).first()[0]
    if not n_rows:
        raise ValueError("there are no labelled payments to learn from")
    return training_df, n_rows


def _build_logistic_regression(family: str, penalty: float) -> LogisticRegression:
    """Build a weighted logistic regression. Standardisation is off, so rare categories are regularised the most."""
    return LogisticRegression(
        weightCol="count",
        family=family,
        regParam=penalty,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )


def predict_payment_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the v1 general payments and predict the nature of payment for v2."""
    path = f"{create_temp_folder(spark, 'nature')}/model"
    train_nature_model(read_table(spark, data_dir, "general_v1"), path)
    return predict_natures(read_table(spark, data_dir, "general_v2"), path)


def predict_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the v1 general payments and score the dispute risk for v2."""
    path = f"{create_temp_folder(spark, 'disputes')}/model"
    train_dispute_model(read_table(spark, data_dir, "general_v1"), path)
    return score_disputes(read_table(spark, data_dir, "general_v2"), path)
