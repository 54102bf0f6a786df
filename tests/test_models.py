"""Tests for model accuracy on held-out rows and for label leakage."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwind.models import amounts, classifiers, forecast, linkage, segments
from ledgerwind.payments import PUBLICATION, SHORT_NAMES, field
from ledgerwind.readings import complete_readings
from ledgerwind.sources.datasets import read_table
from ledgerwind.sources.topics import get_stored_topic
from tests.rows import (
    make_dataframe,
    parse_timestamp,
    make_json_record,
    collect_sorted_rows,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_nature_model_beats_majority_class_baseline(spark, data_dir):
    pdf = to_pandas(classifiers.predict_payment_nature(spark, data_dir))
    assert (pdf.nature == pdf.predicted_nature).mean() >= pdf.nature.value_counts(
        normalize=True
    ).max() + 0.1


def test_dispute_model_meets_auc_threshold(spark, large_data_dir):
    pdf = to_pandas(classifiers.predict_disputes(spark, large_data_dir)).dropna(
        subset="disputed"
    )
    disputed = pdf.disputed.astype(bool)
    auc = (pdf.risk.rank()[disputed].mean() - (disputed.sum() + 1) / 2) / (
        ~disputed
    ).sum()
    assert auc >= 0.78


@pytest.mark.parametrize(
    ("train", "score", "answers", "prediction"),
    [
        (
            classifiers.train_nature_model,
            classifiers.predict_natures,
            [SHORT_NAMES["nature"], "city_of_travel"],
            "predicted_nature",
        ),
        (
            classifiers.train_dispute_model,
            classifiers.score_disputes,
            ["dispute_status_for_publication", "change_type"],
            "risk",
        ),
    ],
)
def test_edge_case_versions_are_scored_once_without_label_leakage(
    spark, odd_data_dir, tmp_path, train, score, answers, prediction
):
    model_path = str(tmp_path / "model")
    train(read_table(spark, odd_data_dir, "general_v1"), model_path)
    test_df = read_table(spark, odd_data_dir, "general_v2").withColumn(
        SHORT_NAMES["form"], F.lit("never seen")
    )
    scored = collect_sorted_rows(
        score(test_df, model_path), "record_id", "published", prediction
    )
    assert [row[:2] for row in scored] == sorted(
        set(collect_sorted_rows(test_df, "record_id", PUBLICATION))
    )
    assert all(value in ("Meal", "Gift") or 0 <= value <= 1 for _, _, value in scored)
    masked_df = test_df.withColumns(dict.fromkeys(answers, F.lit("Yes")))
    assert (
        collect_sorted_rows(
            score(masked_df, model_path), "record_id", "published", prediction
        )
        == scored
    )


def test_streaming_amount_model_beats_mean_baseline(spark, data_dir):
    pdf = to_pandas(amounts.stream_learn_amounts(spark, data_dir))
    assert not pdf.duplicated(["record_id", "published"]).any()
    assert (
        math.sqrt(((pdf.log_amount - pdf.predicted_log_amount) ** 2).mean())
        <= 0.8 * pdf.log_amount.std()
    )


def test_streaming_amount_model_matches_ridge_fit_after_batch_replay(feed, payments):
    training_rows = [
        ("Cash", 100),
        ("Cash", 400),
        ("Goods", 2),
        ("Goods", 3),
        (None, 10),
    ]
    messages = [
        make_json_record(form=form, amount=amount) for form, amount in training_rows
    ]
    # The last message is intentionally truncated.
    for batch in (
        messages[:3],
        [
            *messages[3:],
            make_json_record(amount=-1),
            make_json_record(amount="12"),
            "{",
        ],
    ):
        feed.send(*batch)
        feed.run(amounts.start_learning_amounts)
    feed.forget_last_commit()
    feed.run(amounts.start_learning_amounts)

    forms = ["Cash", "Goods", None, "never seen"]
    design = np.array(
        [[1, *(form == category for category in forms)] for form, _ in training_rows],
        dtype=float,
    )
    weights = np.linalg.solve(
        design.T @ design + np.diag([0, 1, 1, 1, 1]),
        design.T @ np.log([amount for _, amount in training_rows]),
    )
    test_df = payments(
        [{"form": form, "amount": 1} for form in forms]
        + [{"amount": 0}, {"amount": None}],
        "research_v2",
    )
    predicted = collect_sorted_rows(
        amounts.predict_amounts(test_df, feed.output),
        "record_id",
        "predicted_log_amount",
    )
    assert [value for _, value in predicted] == pytest.approx(weights[0] + weights[1:])


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    pdf = to_pandas(segments.physician_segments(spark, data_dir))
    points = np.log(pdf[list(segments.MEASURES)].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert distances[np.arange(len(pdf)), pdf.segment].sum() <= 0.3 * (points**2).sum()


@pytest.mark.parametrize("totals", [[], [5], [5, 5, 5], [1, 1, 1000, None, -4]])
def test_segmentation_round_trips_with_few_or_identical_physicians(
    spark, payments, tmp_path, totals
):
    general_df = payments(
        [
            {"physician_id": str(n), "payer_id": "p", "amount": total}
            for n, total in enumerate(totals)
        ]
    )
    activity_df = segments.physician_activity(general_df)
    path = str(tmp_path / "segments.json")
    segments.fit_segmentation(activity_df).save(spark, path)
    assigned = set(
        collect_sorted_rows(
            segments.Segmentation.load(spark, path).assign(activity_df),
            "total",
            "segment",
        )
    )
    assert assigned == {
        (total, int(total == 1000)) for total in totals if total and total > 0
    }


def test_two_dense_clusters_still_produce_five_segments(spark):
    rows = [
        (size, 1e6 * size + cents / 100, size)
        for size in (1, 50)
        for cents in range(60)
    ]
    activity_df = make_dataframe(
        spark, rows, "n_payments bigint, total double, n_payers bigint"
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    segments.fit_segmentation(activity_df).assign(activity_df),
                    "segment",
                )
            )
        )
        == 5
    )


def test_activity_counts_positive_payments_from_known_payers(payments):
    rows = [
        ("a", "p", 1),
        ("a", "p", 1),
        ("a", "q", 2.5),
        ("a", "r", -1),
        ("a", "", 9),
        ("b", "p", 4),
        ("", "p", 1),
    ]
    general_df = payments(
        [dict(zip(("physician_id", "payer_id", "amount"), row)) for row in rows]
    )
    assert collect_sorted_rows(segments.physician_activity(general_df)) == [
        ("a", 3, 4.5, 2),
        ("b", 1, 4.0, 1),
    ]


def test_forecast_handles_short_training_history(spark):
    measurements = [
        ("10:10", 1),
        ("10:50", 3),
        ("11:10", 4),
        ("11:50", 6),
        ("12:30", 8),
        ("14:00", 0),
    ]
    rows = [
        ("a", parse_timestamp(f"2024-01-01T{time}"), temp)
        for time, temp in measurements
    ]
    readings_df = make_dataframe(
        spark, rows, "location string, event_time timestamp, temp_c double"
    )
    columns = "actual_c", "previous_c", "forecast_c"
    assert collect_sorted_rows(forecast.backtest(readings_df), *columns) == [
        (5, 2, 2),
        (8, 5, 5),
    ]
    assert collect_sorted_rows(
        forecast.backtest(readings_df, test_hours=3), *columns
    ) == [(8, 5, pytest.approx(8, abs=0.3))]


def test_forecast_beats_previous_hour_baseline(spark, data_dir):
    pdf = to_pandas(forecast.forecast_hourly_temperature(spark, data_dir))
    assert (pdf.actual_c - pdf.forecast_c).abs().mean() <= 0.6 * (
        pdf.actual_c - pdf.previous_c
    ).abs().mean()


@pytest.mark.parametrize("tables", ["data_dir", "odd_data_dir"])
def test_forecast_covers_last_day_without_lookahead(spark, request, tables):
    readings_df = complete_readings(
        get_stored_topic(request.getfixturevalue(tables), "weather_topic").read(spark)
    )
    rows = collect_sorted_rows(
        forecast.backtest(readings_df), "start_time", "location", "forecast_c"
    )
    hours = {
        (int(time.timestamp()) // 3600, location)
        for time, location in collect_sorted_rows(readings_df, "event_time", "location")
    }
    expected = {
        (hour, location)
        for hour, location in hours
        if hour > max(hours)[0] - 24 and (hour - 1, location) in hours
    }
    assert [
        (int(time.timestamp()) // 3600, location) for time, location, _ in rows
    ] == sorted(expected)

    cutoff = rows[len(rows) // 2][0]
    perturbed_df = readings_df.withColumn(
        "temp_c",
        F.col("temp_c") + F.when(F.col("event_time") >= cutoff, 50).otherwise(0),
    )
    perturbed_rows = collect_sorted_rows(
        forecast.backtest(perturbed_df), "start_time", "location", "forecast_c"
    )
    assert [row[2] for row in perturbed_rows if row[0] <= cutoff] == pytest.approx(
        [row[2] for row in rows if row[0] <= cutoff]
    )


def test_linkage_recovers_masked_ids_from_corrupted_names(spark, large_data_dir):
    payments_df = read_table(spark, large_data_dir, "general_v2").where(
        field("physician_id") != ""
    )
    first_name = field("first_name")
    last_name = field("last_name")
    bucket = F.pmod(F.xxhash64("record_id"), F.lit(100))
    # The corruption is synthetic: an initial, a dropped letter, or a wrong letter and a missing street.
    corrupted_df = payments_df.withColumns(
        {
            SHORT_NAMES["physician_id"]: F.when(bucket >= 3, field("physician_id")),
            SHORT_NAMES["first_name"]: F.when(
                bucket == 0, F.concat(first_name.substr(1, 1), F.lit("."))
            ).otherwise(first_name),
            SHORT_NAMES["last_name"]: F.when(
                bucket == 1, F.overlay(last_name, F.lit(""), 3, 1)
            )
            .when(bucket == 2, F.overlay(last_name, F.lit("q"), 1, 1))
            .otherwise(last_name),
            SHORT_NAMES["street"]: F.when(bucket != 2, field("street")),
        }
    )
    known_ids = {
        row[0] for row in collect_sorted_rows(corrupted_df, SHORT_NAMES["physician_id"])
    }
    ground_truth = dict(
        collect_sorted_rows(
            payments_df.where(bucket < 3), "record_id", SHORT_NAMES["physician_id"]
        )
    )
    links = dict(
        collect_sorted_rows(
            linkage.link_payments({"v2": corrupted_df}), "record_id", "physician_id"
        )
    )
    assert links.keys() == ground_truth.keys()
    correct = [
        links[record] == (physician if physician in known_ids else None)
        for record, physician in ground_truth.items()
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_linkage_disambiguates_shared_names_and_leaves_unknown_physicians_unlinked(
    payments,
):
    # These people are fictional.
    def make_physician(physician_id, first_name, last_name, street, city="Elm"):
        columns = (
            "physician_id",
            "first_name",
            "last_name",
            "street",
            "city",
            "specialty",
        )
        return dict(
            zip(columns, (physician_id, first_name, last_name, street, city, "Heart"))
        )

    unidentified_rows = [
        make_physician("", "A.", "SMITH", "7 Oak St."),
        make_physician(None, "Bea", "Jnoes", "9 New Road", "Ash"),
        make_physician(None, "Cyrus", "Whitlock", "1 Fir St"),
        make_physician(None, "Ann", "Smith", None),
        make_physician(None, None, "", None),
    ]
    reference_rows = [
        make_physician(str(n), "Ann", "Smith", f"{n} Oak St") for n in [*range(50), 3]
    ] + [make_physician("b", "Bea", "Jones", "1 Fir St")]
    links_df = linkage.link_payments(
        {"v2": payments(unidentified_rows + reference_rows)}, min_score=0.4
    )
    assert collect_sorted_rows(links_df, "record_id", "physician_id", "n_alike") == [
        (1, "7", 1),
        (2, "b", 1),
        (3, None, None),
        (4, "3", 50),
    ]


def test_linkage_prefers_match_score_over_payment_count(payments):
    # These people are fictional.
    shared_fields = {
        "first_name": "Ann",
        "last_name": "Smith",
        "city": "Elm",
        "specialty": "Heart",
    }
    rows = [
        (None, "12 Oak Stret", "111"),
        ("near", "12 Oak Street", "111"),
        *[("paid", "9 Fir Road", "222")] * 2,
    ]
    payments_df = payments(
        [
            shared_fields | dict(zip(("physician_id", "street", "zip_code"), row))
            for row in rows
        ]
    )
    assert collect_sorted_rows(
        linkage.link_payments({"v2": payments_df}), "physician_id"
    ) == [("near",)]


def test_splitting_large_name_block_preserves_links(payments):
    # These people are fictional, and the corruption of their records is synthetic.
    rng = random.Random(0)
    reference_rows = [
        {
            "physician_id": str(n),
            "first_name": "Ann",
            "middle_name": rng.choice(["B", "C", None]),
            "last_name": "Smith",
            "street": "".join(rng.choices("abcdefgh", k=12)),
            "zip_code": str(rng.randrange(60)),
            "city": rng.choice(["Elm", "Ash"]),
            "specialty": "Heart",
        }
        for n in range(200)
    ]
    unidentified_rows = [
        row
        | {
            "physician_id": None,
            "street": row["street"][1:],
            rng.choice(["zip_code", "city"]): None,
        }
        for row in reference_rows[:60]
    ]
    tables = {"v2": payments(unidentified_rows + reference_rows)}
    split_links, unsplit_links = (
        collect_sorted_rows(linkage.link_payments(tables, crowd=block_size))
        for block_size in (5, 1000)
    )
    assert split_links == unsplit_links
    assert [physician_id for *_, physician_id, _, _ in split_links] == [
        str(n) for n in range(60)
    ]
