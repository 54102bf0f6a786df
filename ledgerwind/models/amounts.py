"""A model of research payment amounts, trained incrementally on the record stream.

The model is a ridge regression of log amount on hashed categorical features. Its sufficient statistics
are kept in streaming state, so every message counts exactly once, and the model after any micro-batch
matches a batch fit on all messages so far.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.functions.text import distinct_non_empty, null_to_empty
from ledgerwind.payments import AMOUNT, PUBLICATION, SHORT_NAMES, field
from ledgerwind.sources.datasets import read_table
from ledgerwind.sources.topics import Topic, get_stored_topic
from ledgerwind.sources.versioned import VersionedTable
from ledgerwind.streaming.codec import decode_well_formed_records
from ledgerwind.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start, await_queries
from ledgerwind.workspace import create_temp_folder

# Bounds the size of the streaming state and the linear system, regardless of feature cardinality.
NUM_HASH_BUCKETS = 2048
_RIDGE_PENALTY = 1.0

_CATEGORICAL_FEATURES = (
    SHORT_NAMES["form"],
    SHORT_NAMES["recipient_type"],
    "preclinical_research_indicator",
)
_EXPENSE_COLUMNS = tuple(f"expenditure_category{number}" for number in range(1, 7))
_TRIAL_ID_COLUMN = "clinicaltrials_gov_identifier"
_INPUT_COLUMNS = (
    AMOUNT,
    *_CATEGORICAL_FEATURES,
    *_EXPENSE_COLUMNS,
    _TRIAL_ID_COLUMN,
    SHORT_NAMES["study"],
)


def _slots() -> list[Column]:
    """Return a payment's hashed feature indices into the weight vector. Index 0 is the intercept."""
    features = {
        **{name: F.col(name) for name in _CATEGORICAL_FEATURES},
        "n_expenses": F.size(
            distinct_non_empty([F.col(name) for name in _EXPENSE_COLUMNS])
        ),
        "is_registered": null_to_empty(_TRIAL_ID_COLUMN) != "",
        "stage": F.regexp_extract(
            F.lower(field("study")), r"\b(?:stage|phase) (\w+)", 1
        ),
    }
    hashes = (
        F.xxhash64(F.lit(name), null_to_empty(value.cast("string")))
        for name, value in features.items()
    )
    return [
        F.lit(0),
        *(
            (1 + F.pmod(feature_hash, F.lit(NUM_HASH_BUCKETS - 1))).cast("int")
            for feature_hash in hashes
        ),
    ]


def _log_amount() -> Column:
    return F.ln(F.col(AMOUNT).cast("double")).alias("log_amount")


def compute_sufficient_statistics(payments: DataFrame) -> DataFrame:
    """Count positive payments and sum their log amounts for each pair of feature indices."""
    return (
        payments.filter(F.col(AMOUNT) > 0)
        .select(_log_amount(), F.array(*_slots()).alias("slots"))
        .withColumn("i", F.explode_outer("slots"))
        .withColumn("j", F.explode_outer("slots"))
        .filter("i <= j")
        .groupBy("i", "j")
        .agg(F.count("*").alias("n"), F.sum("log_amount").alias("log_sum"))
    )


def solve_weights(stats_df: DataFrame) -> list[float]:
    """Solve for the ridge regression weights using the output of `compute_sufficient_statistics`."""
    i, j, n, log_sum = (column.to_numpy() for column in stats_df.toArrow().columns)
    weights = np.zeros(NUM_HASH_BUCKETS)
    active_indices = np.unique(j)
    row = np.searchsorted(active_indices, i)
    column = np.searchsorted(active_indices, j)
    xtx = np.zeros((len(active_indices), len(active_indices)))
    xty = np.zeros(len(active_indices))
    xtx[row, column] = xtx[column, row] = n
    xty[column[i == 0]] = log_sum[i == 0]
    weights[active_indices] = np.linalg.solve(
        xtx + np.diag(_RIDGE_PENALTY * (active_indices > 0)), xty
    )
    return weights.tolist()


def start_learning_amounts(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a streaming query that trains on `topic` and saves a model version to `path` after each micro-batch."""
    model_table = VersionedTable(spark, path)

    def save_model(stats_df: DataFrame, _: int) -> None:
        model_df = spark.range(1, numPartitions=1).select(
            _array_literal(solve_weights(stats_df)).alias("weights")
        )
        previous_version = model_table.latest()
        model_table.commit(
            previous_version,
            model_df,
            replacing=previous_version.folders if previous_version else (),
        )

    stats_df = compute_sufficient_statistics(
        decode_well_formed_records(topic.stream(spark), columns=_INPUT_COLUMNS)
    )
    return start(
        spark,
        stats_df.writeStream.outputMode("complete").foreachBatch(save_model),
        checkpoint,
        interval,
    )


def predict_amounts(payments: DataFrame, path: str) -> DataFrame:
    """Return actual and predicted log amounts for each positive payment version, using the latest model at `path`."""
    weights = _array_literal(
        VersionedTable(payments.sparkSession, path).read().first().weights
    )
    prediction = sum(F.get(weights, index) for index in _slots()).alias(
        "predicted_log_amount"
    )
    positive_df = payments.filter(F.col(AMOUNT) > 0)
    return positive_df.select(
        "record_id", F.col(PUBLICATION).alias("published"), _log_amount(), prediction
    ).distinct()


def _array_literal(weights: list[float]) -> Column:
    """Encode a long array as a single constant; `lit` would build an expression for each element."""
    return F.from_json(F.lit(json.dumps(weights)), "array<double>")


def stream_learn_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the amount model on the JSON topic, then predict log amounts for the v2 research payments."""
    temp_dir = create_temp_folder(spark, "amounts")
    topic = get_stored_topic(data_dir, "research_json_topic")
    await_queries(
        start_learning_amounts(
            spark, topic, f"{temp_dir}/model", f"{temp_dir}/checkpoint", interval=None
        )
    )
    return predict_amounts(
        read_table(spark, data_dir, "research_v2"), f"{temp_dir}/model"
    )
