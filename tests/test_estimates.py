"""Test approximate aggregations and sampling against exact results."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerwind.operators import aggregates
from ledgerwind.payments import AMOUNT, SHORT_NAMES
from ledgerwind.plans import anomalies, estimates
from ledgerwind.sources.datasets_sql import GENERAL
from tests.compare import run_sql
from tests.rows import collect_sorted_rows

parametrize_data_dirs = pytest.mark.parametrize(
    "tables", ["large_data_dir", "odd_data_dir"]
)


@pytest.fixture(params=[2, aggregates.TASKS_PER_MERGE], ids=["many_lanes", "one_lane"])
def lanes(request, monkeypatch):
    monkeypatch.setattr(aggregates, "TASKS_PER_MERGE", request.param)


def query_exact_rows(sql, input_dir):
    return [tuple(row.values()) for row in run_sql(sql, input_dir).to_pylist()]


@parametrize_data_dirs
def test_reach_is_exact_at_low_cardinality(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    sql = f"""SELECT payer_id, program_year, count(DISTINCT physician_id) FROM {GENERAL}
              WHERE payer_id <> '' AND physician_id <> '' AND program_year IS NOT NULL
              GROUP BY payer_id, ROLLUP (program_year)"""
    assert Counter(
        collect_sorted_rows(estimates.approx_physician_reach(spark, input_dir))
    ) == Counter(query_exact_rows(sql, input_dir))


def test_high_cardinality_reach_merges_across_years_and_ignores_duplicates(
    spark, tmp_path, lanes
):
    def make_year_payments(year, start_id, end_id):
        return spark.range(start_id, end_id).selectExpr(
            "'p' AS payer_id",
            f"{year} AS program_year",
            "string(id) AS physician_profile_id",
        )

    def store_and_estimate_reach(payments_df):
        sketches_df = estimates.store_reach_sketches(payments_df, str(tmp_path))
        return dict(
            collect_sorted_rows(
                estimates.estimate_reach(sketches_df), "program_year", "n_physicians"
            )
        )

    store_and_estimate_reach(make_year_payments(2016, 0, 100_000))
    next_year_df = make_year_payments(2017, 50_000, 200_000)
    reach = store_and_estimate_reach(next_year_df)
    assert reach == pytest.approx(
        {2016: 100_000, 2017: 150_000, None: 200_000}, rel=0.05
    )
    assert (
        store_and_estimate_reach(next_year_df.union(next_year_df).repartition(3))
        == reach
    )


@parametrize_data_dirs
def test_quantiles_are_observed_amounts_within_rank_error(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    sql = f"""SELECT nature, program_year, list(amount ORDER BY amount) FROM {GENERAL}
              WHERE amount IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {
        (nature, year): amounts
        for nature, year, amounts in query_exact_rows(sql, input_dir)
    }
    actual = collect_sorted_rows(estimates.approx_amount_quantiles(spark, input_dir))
    assert len(actual) == len(amounts_by_group)
    for nature, year, n, *quantiles in actual:
        assert n == len(amounts_by_group[nature, year]) and quantiles == sorted(
            quantiles
        )
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in [
                amount
                for rank, amount in enumerate(amounts_by_group[nature, year], 1)
                if abs(rank - q * n) <= 0.001 * n + 1
            ]


def test_quantiles_stay_accurate_when_group_exceeds_sketch_capacity(spark, lanes):
    n = 1_000_000
    payments_df = spark.range(1, n + 1, numPartitions=7).selectExpr(
        f"'Meal' AS {SHORT_NAMES['nature']}",
        "2016 AS program_year",
        f"CAST(id AS decimal(18, 2)) AS {AMOUNT}",
    )
    [(_, _, count, *quantiles)] = collect_sorted_rows(
        estimates.amount_quantiles(payments_df)
    )
    assert count == n
    assert list(map(float, quantiles)) == pytest.approx(
        [0.5 * n, 0.9 * n, 0.99 * n], abs=0.001 * n
    )


@parametrize_data_dirs
def test_frequent_product_counts_are_within_error_bounds(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact_counts = Counter(
        product
        for (product,) in query_exact_rows(
            f"SELECT unnest(products) FROM {GENERAL}", input_dir
        )
    )
    actual = collect_sorted_rows(estimates.approx_frequent_products(spark, input_dir))
    assert {
        product
        for product, n in exact_counts.items()
        if n >= 0.002 * exact_counts.total()
    } <= {row[0] for row in actual}
    for product, estimate, total_count in actual:
        assert total_count == exact_counts.total()
        assert (
            abs(estimate - exact_counts[product])
            <= 0.001 * total_count
            <= exact_counts[product]
        )


def test_frequent_products_stay_accurate_when_cardinality_exceeds_sketch_capacity(
    spark, lanes
):
    name_expr = "IF(id % 2 = 0, concat('rare', id), concat('product', floor(pow(1.0001, pmod(xxhash64(id), 60000)))))"
    payments_df = spark.range(400_000, numPartitions=5).selectExpr(
        f"{name_expr} AS product_name_1",
        f"upper({name_expr}) || ' ' AS product_name_2",
        "'' AS product_name_3",
    )
    exact_counts = dict(
        collect_sorted_rows(
            payments_df.groupBy("product_name_1").count().filter("count > 1")
        )
    )
    actual = collect_sorted_rows(estimates.frequent_products(payments_df))
    assert (
        {product for product, n in exact_counts.items() if n >= 800}
        <= {product for product, _, _ in actual}
        != set()
    )
    for product, estimate, total_count in actual:
        assert (
            total_count == 400_000
            and exact_counts[product] >= 400
            and abs(estimate - exact_counts[product]) <= 400
        )


def test_frequent_products_is_empty_for_blank_product_names(payments):
    assert (
        collect_sorted_rows(
            estimates.frequent_products(payments([{"product_name_1": " "}]))
        )
        == []
    )


def test_audit_sample_is_unbiased_and_deterministic(payments):
    rng = random.Random(1)
    ids_by_payer = {
        str(payer): list(
            range(1000 * payer, 1000 * payer + rng.choice([1, 20, 21, 150]))
        )
        for payer in range(90)
    }
    rows = [
        {"payer_id": payer, "record_id": record_id}
        for payer, ids in ids_by_payer.items()
        for record_id in ids
    ]
    duplicates = [row for row in rows if row["record_id"] % 1000 < 10] * 5
    general_df = payments([*rows, *duplicates, {"payer_id": ""}, {"payer_id": None}])

    sample = collect_sorted_rows(anomalies.sample_per_payer(general_df))
    sampled_ids = defaultdict(list)
    for payer, draw_no, record_id, n_records, weight in sample:
        sampled_ids[payer].append(record_id)
        assert (draw_no, n_records, weight) == (
            len(sampled_ids[payer]),
            len(ids_by_payer[payer]),
            n_records / min(n_records, 20),
        )
    assert {payer: len(set(ids)) for payer, ids in sampled_ids.items()} == {
        payer: min(len(ids), 20) for payer, ids in ids_by_payer.items()
    }
    relative_ranks = [
        (ids_by_payer[payer].index(record_id) + 0.5) / n_records
        for payer, _, record_id, n_records, _ in sample
        if n_records > 21
    ]
    assert 0.45 < sum(relative_ranks) / len(relative_ranks) < 0.55

    assert (
        collect_sorted_rows(
            anomalies.sample_per_payer(
                general_df.repartition(5).sortWithinPartitions(F.desc("record_id"))
            )
        )
        == sample
    )
    assert collect_sorted_rows(anomalies.sample_per_payer(general_df, seed=1)) != sample
