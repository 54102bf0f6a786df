"""Test funding report edge cases, plans and input readers."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerwind.operators.reshape import union_aligned
from ledgerwind.payments import AMOUNT
from ledgerwind.plans import funding
from ledgerwind.sources.datasets import read_merged, read_unioned
from ledgerwind.sources.sinks import overwrite_json, write_parquet
from tests.rows import list_data_files, make_dataframe, collect_sorted_rows


def make_hospital_payments(hospital_id, *amounts_by_day):
    return [
        {"payer": "p", "hospital_id": hospital_id, "paid_on": day, "amount": amount}
        for day, amount in amounts_by_day
    ]


def test_concentrated_funding(payments):
    general_df = payments(
        make_hospital_payments(
            "pooled years", ("2014-01-05", 45), ("2015-01-31", 45), ("2015-03-01", 10)
        )
        + make_hospital_payments(
            "a cent short",
            ("2015-01-05", "899999999999.99"),
            ("2015-02-05", "100000000000.01"),
        )
        + make_hospital_payments("zero", ("2015-01-05", 5), ("2015-02-05", -5))
        + make_hospital_payments("negative", ("2015-01-05", -95), ("2015-02-05", -5))
        + make_hospital_payments(
            "twice", ("2015-01-05", 10), (None, 10), ("2015-03-05", -15)
        )
        + make_hospital_payments(None, ("2015-01-05", 10))
    )
    assert collect_sorted_rows(
        funding.concentrated_funding(general_df), "hospital_id", "funding_percentage"
    ) == [
        ("negative", 95.0),
        ("pooled years", 90.0),
        ("twice", 200.0),
        ("twice", 200.0),
    ]


def test_top_k_breaks_ties_by_key_and_ranks_null_totals_last(payments):
    rows = [
        {"specialty": name, "state": "CA", "amount": 5} for name in ("b", "B", None, "")
    ]
    general_df = payments(
        [*rows, {"specialty": "A", "amount": None}, {"specialty": "z", "amount": -1}]
    )
    assert [
        row.specialty for row in funding.top_specialty_states(general_df, k=3).collect()
    ] == [None, "", "B"]
    assert [
        row.specialty for row in funding.top_specialty_states(general_df).collect()
    ][-2:] == ["z", "A"]


def test_pivot_groups_null_specialty_and_includes_unlisted_years_in_total(payments):
    research_df = payments(
        [
            {"program_year": year, "amount": 1}
            for year in (2013, 2014, 2014, 2019, None)
        ],
        "research_v2",
    )
    assert collect_sorted_rows(funding.specialty_by_year(research_df)) == [
        (None, 5.0, 1.0, 2.0, None, None, None)
    ]


def test_combined_funding_drops_unmatched_and_null_join_keys(payments):
    def make_specialty_payments(*specialties):
        return payments(
            [
                {"specialty": name, "program_year": 2015, "amount": "0.10"}
                for name in specialties
            ]
        )

    combined_df = funding.combined_funding(
        make_specialty_payments("", "", "general only", None),
        make_specialty_payments("", "research only", None),
    )
    assert collect_sorted_rows(combined_df) == [("", 2015, 0.3)]


def test_union_aligned_widens_types_and_preserves_values(spark):
    left_df = make_dataframe(
        spark, [(1.0, 2015, 7, "x")], "a float, year int, code int, left string"
    )
    right_df = make_dataframe(
        spark,
        [("y", "n/a", 2**40, 2.0)],
        "right string, code string, year bigint, a double",
    )
    union_df = union_aligned([left_df, right_df])
    assert union_df.dtypes == [
        ("a", "double"),
        ("year", "bigint"),
        ("code", "string"),
        ("left", "string"),
        ("right", "string"),
    ]
    assert collect_sorted_rows(union_df) == [
        (1.0, 2015, "7", "x", None),
        (2.0, 2**40, "n/a", None, "y"),
    ]


@pytest.mark.parametrize("read", [read_merged, read_unioned])
@pytest.mark.parametrize("partitioned", [(), ("v1",), ("v1", "v2")])
def test_report_reads_unpartitioned_and_partitioned_inputs_and_overwrites_output(
    spark, payments, tmp_path, read, partitioned
):
    paths = []
    for layout in ("v1", "v2"):
        df = payments(
            [
                {"payer": "p", "specialty": "s", "program_year": year, "amount": 1}
                for year in (2015, 2016, None)
            ],
            f"general_{layout}",
        )
        paths.append(str(tmp_path / layout))
        write_parquet(
            df,
            paths[-1],
            partition_by=["program_year"] if layout in partitioned else [],
        )
    for year in (None, 2015):
        funding.run_report(
            spark,
            funding.payer_specialty_funding,
            [paths],
            str(tmp_path / "report"),
            read=read,
            year=year,
        )
    [file] = list_data_files(tmp_path / "report", "json")
    assert json.loads(file.read_text()) == {
        "payer": "p",
        "specialty": "s",
        "total": 2.0,
    }


def test_report_rejects_output_path_overlapping_input(spark, payments):
    input_dir = str(Path(payments([{}]).inputFiles()[0].removeprefix("file://")).parent)
    with pytest.raises(ValueError, match="overlaps"):
        funding.run_report(
            spark,
            funding.payer_specialty_funding,
            [[input_dir]],
            f"file://{input_dir}/",
        )


@pytest.mark.parametrize("target", ["own", "own/notes.txt"])
def test_report_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "own").mkdir()
    (tmp_path / "own" / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="will not be replaced"):
        overwrite_json(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "own" / "notes.txt").read_text() == "keep"


def test_read_merged_normalizes_column_names_and_types(spark, tmp_path):
    schema = (
        "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name string, Physician_Specialty string, "
        "Total_Amount_of_Payment_USDollars float, Program_Year string"
    )
    make_dataframe(
        spark,
        [("p", "s", 0.1, "2015"), ("p", "s", 0.2, "2015"), ("p", "s", 9.0, "")],
        schema,
    ).write.parquet(str(tmp_path / "old"))
    general_df = read_merged(spark, str(tmp_path / "old"))
    assert general_df.filter(F.col(AMOUNT) > 1).first().program_year is None
    assert collect_sorted_rows(funding.payer_specialty_funding(general_df, 2015)) == [
        ("p", "s", 0.3)
    ]
