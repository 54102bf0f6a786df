"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import contextlib
import io
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerwind.cli.reports import REPORTS
from ledgerwind.ingest.decode import decode_lines
from ledgerwind.layouts import RESEARCH_MESSAGE
from ledgerwind.maintenance import refresh, versions
from ledgerwind.payments import latest_versions
from ledgerwind.plans import anomalies, funding, physicians, research
from ledgerwind.readings import complete_readings
from ledgerwind.sources.datasets import (
    dataset_paths,
    read_general,
    read_merged,
    read_research,
    table_path,
)
from ledgerwind.sources.files import repartition_single_file
from ledgerwind.sources.sinks import write_parquet
from ledgerwind.sources.topics import get_stored_topic
from ledgerwind.streaming.codec import as_lines, decode_well_formed_records
from tests.compare import assert_matches_sql
from tests.sql_cases import SQL_CASES


def get_query_plan(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_yearly_report_prunes_columns_and_pushes_down_filter(spark, data_dir):
    plan = get_query_plan(
        funding.top_specialty_states(read_general(spark, data_dir), 2015)
    )
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schema.count(":") == 4
    assert "EqualTo(program_year,2015)" in plan
    assert "TakeOrderedAndProject" in plan


def test_yearly_report_prunes_partitions(spark, payments, tmp_path):
    write_parquet(
        payments([{"program_year": 2015}, {"program_year": 2016}]),
        str(tmp_path / "out"),
        partition_by=["program_year"],
    )
    plan = get_query_plan(
        funding.payer_specialty_funding(read_merged(spark, str(tmp_path / "out")), 2015)
    )
    assert re.search(r"PartitionFilters: \[.*program_year#\d+ = 2015", plan)


@pytest.mark.parametrize(
    "report",
    [funding.concentrated_funding, funding.specialty_by_year, funding.monthly_shares],
)
def test_shares_and_pivots_scan_once_without_joins(spark, data_dir, report):
    plan = get_query_plan(report(read_research(spark, data_dir)))
    assert plan.count("ReadSchema") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "rank",
    [latest_versions, physicians.best_paid_physicians, anomalies.sample_per_payer],
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, rank):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_query_plan(rank(read_general(spark, data_dir)), "simple"),
    )


@pytest.mark.parametrize(
    ("rows_per_group", "is_shuffled"), [(10_000, True), (500, False)]
)
def test_only_unsplittable_files_are_repartitioned(
    spark, tmp_path, rows_per_group, is_shuffled
):
    if spark.sparkContext.defaultParallelism not in range(3, 17):
        pytest.skip("the file's size suits 3 to 16 cores")
    path = str(tmp_path / "one.parquet")
    rng = random.Random(0)
    table = pa.table(
        {"id": range(8000), "noise": [rng.randbytes(4000) for _ in range(8000)]}
    )
    pq.write_table(table, path, row_group_size=rows_per_group)
    assert (
        "Exchange"
        in get_query_plan(repartition_single_file(spark.read.parquet(path), path, "id"))
    ) == is_shuffled


@pytest.mark.parametrize(
    "job",
    [
        versions.latest_record_versions,
        versions.record_version_history,
        versions.refresh_field_changes,
        refresh.upsert_general_refresh,
        anomalies.match_reversals,
        anomalies.payment_outliers,
        research.sponsor_payments_to_investigators,
    ],
)
def test_results_match_sql_without_broadcast_joins(
    spark, odd_data_dir, without_broadcasts, job
):
    assert_matches_sql(job(spark, odd_data_dir), dict(SQL_CASES)[job], odd_data_dir)


def test_filters_do_not_duplicate_parsing(spark, data_dir):
    csv_df, json_df, weather_df = (
        get_stored_topic(data_dir, name).read(spark)
        for name in ("research_csv_topic", "research_json_topic", "weather_topic")
    )
    predicate = "payer_id <> '' AND total_amount_of_payment_usdollars > 0"
    assert (
        get_query_plan(
            decode_lines(as_lines(csv_df), RESEARCH_MESSAGE).where(predicate)
        ).count("from_csv(")
        == 1
    )
    assert (
        get_query_plan(decode_well_formed_records(json_df).where(predicate)).count(
            "from_json("
        )
        == 1
    )
    assert get_query_plan(complete_readings(weather_df)).count("from_json(") == 1


@pytest.mark.parametrize("name", REPORTS)
def test_reports_need_no_python_udfs_broadcasts_or_unpartitioned_windows(
    spark, odd_data_dir, without_broadcasts, name
):
    general_paths = dataset_paths(odd_data_dir, "general")
    paths = {
        "general": general_paths,
        "dataset": general_paths,
        "research": dataset_paths(odd_data_dir, "research"),
        "stored": general_paths[1:],
        "refresh": [table_path(odd_data_dir, "general_refresh")],
        "topic": [table_path(odd_data_dir, "weather_topic")],
    }
    report = REPORTS[name]
    result_df = report.compute(
        *((report.read or read_merged)(spark, *paths[table]) for table in report.inputs)
    )
    plan = get_query_plan(result_df, "simple")
    assert not re.search("Python|Pandas|CartesianProduct|Broadcast", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
