"""Test dataset refresh, reload and compaction, including reruns and interrupted runs."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerwind.ingest.config import LoadConfig, OnError
from ledgerwind.layouts import NAMED_LAYOUTS, RESEARCH_MESSAGE
from ledgerwind.maintenance import partitions, partitions_sql
from ledgerwind.maintenance.archived import backfill_and_report
from ledgerwind.maintenance.refresh import CurrentPayments, FundingTotals
from ledgerwind.maintenance.versions import as_of, build_version_history
from ledgerwind.payments import AMOUNT
from ledgerwind.sources.datasets import read_merged
from ledgerwind.sources.sinks import overwrite_compacted, write_parquet
from ledgerwind.sources.versioned import UpsertTable, VersionedTable
from ledgerwind.streaming.records import start_archive
from tests.compare import assert_matches_sql
from tests.rows import (
    make_csv_line,
    list_data_files,
    make_dataframe,
    make_json_record,
    make_payment_table,
    collect_sorted_rows,
    write,
)

EARLY = "12/31/2016"
MIDDLE = "06/25/2017"
LATE = "01/15/2018"


def version(record_id, publication_date, year, amount, change_type="NEW"):
    field_names = (
        "record_id",
        "published",
        "program_year",
        "amount",
        "change_type",
        "payer",
    )
    return dict(
        zip(field_names, (record_id, publication_date, year, amount, change_type, "p"))
    )


STORED_ROWS = [
    version(1, MIDDLE, 2015, 1),
    version(2, MIDDLE, 2016, 2),
    version(3, MIDDLE, 2017, 3),
    version(4, MIDDLE, 2017, 4),
    version(5, LATE, 2017, 5, "DELETED"),
    version(6, MIDDLE, None, 6),
]
REFRESH_ROWS = [
    version(2, LATE, 2017, 20),
    version(3, LATE, 2017, 3, "DELETED"),
    version(4, EARLY, 2017, 40),
    version(5, MIDDLE, 2017, 50),
    version(6, MIDDLE, None, None),
    version(7, LATE, 2018, 7),
    version(8, LATE, 2018, 8, "DELETED"),
]
EXPECTED_MERGED_ROWS = [
    (1, 2015, 1),
    (2, 2017, 20),
    (4, 2017, 4),
    (6, None, None),
    (7, 2018, 7),
]
EXPECTED_TOTALS = [(None, 1, 0), (2015, 1, 1), (2017, 2, 24), (2018, 1, 7)]


def test_merge_is_atomic_and_idempotent(spark, payments, tmp_path, stop_before):
    table = CurrentPayments(spark, str(tmp_path / "current"))
    table.merge(payments(STORED_ROWS), "stored")
    initial_df = table.read()
    with stop_before("create_text", "/versions/"):
        table.merge(payments(REFRESH_ROWS), "refresh")
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(initial_df)

    for _ in range(2):
        table.merge(payments(REFRESH_ROWS * 2), "refresh")
        assert (
            collect_sorted_rows(table.read(), "record_id", "program_year", AMOUNT)
            == EXPECTED_MERGED_ROWS
        )
    assert set(NAMED_LAYOUTS["general_v2"].columns) < set(table.read().columns)
    files = table.read().inputFiles()
    assert not [file for file in files if "program_year=2016" in file]
    assert {file for file in files if "program_year=2015" in file} < set(
        initial_df.inputFiles()
    )


def test_merge_writes_only_changed_rows(spark, payments, tmp_path):
    def count_written_rows():
        return sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(tmp_path / "current")
        )

    table = CurrentPayments(spark, str(tmp_path / "current"))
    table.merge(
        payments([version(record_id, EARLY, 2016, 1) for record_id in range(100)]),
        "stored",
    )
    for publication_date, year, expected_count in (
        (MIDDLE, 2017, 102),
        (MIDDLE, 2017, 102),
        (LATE, 2016, 104),
        (MIDDLE, 2017, 104),
    ):
        table.merge(payments([version(7, publication_date, year, 2)]), "refresh")
        assert count_written_rows() == expected_count
    assert collect_sorted_rows(table.read(), "record_id", "program_year", AMOUNT) == [
        (n, 2016, 1 + (n == 7)) for n in range(100)
    ]


def test_read_excludes_superseded_rows_before_partition_compaction(
    spark, payments, tmp_path
):
    table = CurrentPayments(spark, str(tmp_path / "current"), fold_share=1)
    for rows, origin in (
        (STORED_ROWS, "stored"),
        (REFRESH_ROWS, "refresh"),
        (REFRESH_ROWS, "refresh"),
    ):
        table.merge(payments(rows), origin)
    assert (
        collect_sorted_rows(table.read(), "record_id", "program_year", AMOUNT)
        == EXPECTED_MERGED_ROWS
    )


def test_archive_backfill_is_idempotent(spark, payments, feed, tmp_path):
    dataset_path, rejects_path, report_path, header_path = (
        str(tmp_path / name) for name in ("research", "rejects", "report", "header")
    )
    write_parquet(
        payments([version(1, EARLY, 2016, 1)] * 2, "research_v1"),
        dataset_path,
        partition_by=["program_year"],
    )
    (tmp_path / "header").write_text(RESEARCH_MESSAGE.header)
    messages = [
        ("01", EARLY, 10),
        ("1", LATE, 20),
        ("1", LATE, 30),
        ("x", LATE, 40),
        ("2", "", 50),
    ]
    feed.send(
        *(
            make_json_record(
                record_id=raw_id, published=day, amount=amount, program_year="2016"
            )
            for raw_id, day, amount in messages
        )
    )
    feed.run(start_archive, header_path, with_ids=True)
    for _ in range(2):
        assert collect_sorted_rows(
            backfill_and_report(
                spark, feed.output, dataset_path, rejects_path, report_path
            )
        ) == [(None, 2016, 2, 1, 22.0)]
    reasons = collect_sorted_rows(
        spark.read.parquet(rejects_path), "message_id", "reject_reason"
    )
    assert reasons == [(4, "record_id"), (5, "publication_date")]
    assert set(payments([], "research_v2").dtypes) < set(
        read_merged(spark, dataset_path).dtypes
    )


@pytest.mark.parametrize("partition_by", [[], ["year"]])
def test_file_count_scales_with_row_count(spark, tmp_path, partition_by):
    for n_rows in (300, 1200):
        df = spark.range(n_rows).withColumn("year", F.lit(2016))
        overwrite_compacted(df, str(tmp_path / "out"), partition_by, rows_per_file=100)
        assert len(list_data_files(tmp_path / "out")) == n_rows // 100


@pytest.mark.parametrize("stopped_at", ["/ledger/", "/totals/"])
def test_totals_update_recovers_from_interruption_and_is_idempotent(
    spark, payments, tmp_path, stop_before, stopped_at
):
    totals = FundingTotals(spark, str(tmp_path / "funding"))
    totals.apply(payments(STORED_ROWS))
    with stop_before("create_text", stopped_at):
        totals.apply(payments(REFRESH_ROWS))
    for _ in range(2):
        totals.apply(payments(REFRESH_ROWS))
        assert (
            collect_sorted_rows(totals.read(), "program_year", "n", "total")
            == EXPECTED_TOTALS
        )


def test_version_history_supports_point_in_time_queries(payments):
    history_df = build_version_history(payments(STORED_ROWS), payments(REFRESH_ROWS))

    def collect_as_of(as_of_date):
        return collect_sorted_rows(
            as_of(history_df, F.lit(as_of_date).cast("date")),
            "record_id",
            "program_year",
            AMOUNT,
        )

    assert collect_as_of("2016-12-30") == []
    assert collect_as_of("2016-12-31") == [(4, 2017, 40)]
    assert collect_as_of("2018-01-14") == [
        (1, 2015, 1),
        (2, 2016, 2),
        (3, 2017, 3),
        (4, 2017, 4),
        (5, 2017, 50),
        (6, None, None),
    ]
    assert collect_as_of("2018-01-15") == EXPECTED_MERGED_ROWS


def test_reload_overwrites_only_target_year_partition(spark, payments, tmp_path):
    dataset_path = str(tmp_path / "general")
    rejects_path = str(tmp_path / "rejects")
    write_parquet(payments(STORED_ROWS), dataset_path, partition_by=["program_year"])
    other_year_mtimes = {
        file: file.stat().st_mtime_ns
        for file in list_data_files(dataset_path)
        if "program_year=2017" not in file.parts
    }
    # The last line is intentionally malformed.
    lines = [
        make_csv_line(record_id=9, program_year=2017, amount="9.5"),
        make_csv_line(record_id=10, program_year=2016),
        "short",
    ]
    (tmp_path / "new.csv").write_text("\n".join(lines))
    load_config = LoadConfig(
        "new",
        str(tmp_path / "new.csv"),
        dataset_path,
        NAMED_LAYOUTS["general_v2"],
        on_error=OnError.REJECT,
        rejects_path=rejects_path,
    )

    for year in (2017, 2017, 2015):
        partitions.reload_year(spark, load_config, year)
        actual = collect_sorted_rows(
            read_merged(spark, dataset_path), "record_id", AMOUNT
        )
        assert actual == [(1, 1), (2, 2), (6, 6), (9, Decimal("9.5"))]
    assert {
        file: file.stat().st_mtime_ns for file in other_year_mtimes
    } == other_year_mtimes
    assert collect_sorted_rows(spark.read.parquet(rejects_path), "line_text") == [
        ("short",)
    ]


def test_compaction_splits_skewed_partition_evenly_and_merges_small_files(
    spark, tmp_path
):
    source = tmp_path / "source"
    target = tmp_path / "target"
    for file_index in range(16):
        years = [2016] * 2000 + [2017, None]
        write(
            make_payment_table(
                [
                    {"program_year": year, "payer": f"{file_index}-{n * 7919}"}
                    for n, year in enumerate(years)
                ]
            ),
            source,
        )
    source_files = list_data_files(source)
    for _ in range(2):
        compacted_df = partitions.compact_by_year(
            spark, [str(source)], str(target), rows_per_file=7000
        )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(target / "program_year=2016")
    ]
    assert len(row_counts) == 5 and max(row_counts) <= 1.1 * min(row_counts)
    assert len(list_data_files(target / "program_year=2017")) == 1
    assert (compacted_df.count(), list_data_files(source)) == (16 * 2002, source_files)
    with pytest.raises(ValueError, match="overlaps"):
        partitions.compact_by_year(spark, [str(source)], str(source / "inside"))


@pytest.mark.parametrize("tables", ["data_dir", "odd_data_dir"])
def test_compaction_preserves_control_totals(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    control_totals_df = partitions.compact_research_by_year(spark, input_dir)
    assert_matches_sql(
        control_totals_df.drop("n_files"), partitions_sql.RESEARCH_YEARS, input_dir
    )
    assert all(
        1 <= n_files <= n_rows
        for n_files, n_rows in collect_sorted_rows(
            control_totals_df, "n_files", "n_rows"
        )
    )


def test_upsert_table_compaction_keeps_highest_ranked_row_per_key(spark, tmp_path):
    schema = "key int, rank int, value int"
    table, expected = UpsertTable(spark, str(tmp_path), ["key"], ["rank"], fold=2), {}
    table.create(make_dataframe(spark, [], schema).schema)
    assert collect_sorted_rows(table.read()) == []
    for merge_number in range(1, 8):
        rows = [
            (key, key * merge_number % 3, merge_number)
            for key in range(merge_number % 3, 6, 2)
        ]
        table.merge(make_dataframe(spark, rows, schema))
        expected |= {row[0]: max(row, expected.get(row[0], row)) for row in rows}
        assert collect_sorted_rows(table.read()) == sorted(expected.values())
        assert (
            len(VersionedTable(spark, str(tmp_path)).latest().folders)
            == merge_number.bit_count()
        )
    unused_folders = VersionedTable(spark, str(tmp_path)).unused_folders()
    assert len(unused_folders) == 4 and not any(
        folder in file
        for folder in unused_folders
        for file in table.read().inputFiles()
    )


def test_conflicting_commit_from_stale_version_fails(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    base_version = table.commit(None, spark.range(1))
    table.commit(base_version, spark.range(1, 2))
    with pytest.raises(FileExistsError):
        table.commit(base_version, spark.range(2, 3))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert collect_sorted_rows(table.read(base_version)) == [(0,)]
