"""Test CSV loading and conversion. The malformed lines in these tests are synthetic."""

import datetime
import json
import random
import shutil
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerwind.ingest.audits import quarantine_landing_rejects
from ledgerwind.ingest.config import LoadConfig, OnError, describe_layout, parse_config
from ledgerwind.ingest.configured import LineCounts, run_config, run_load
from ledgerwind.ingest.incremental import (
    read_incremental_loads,
    start_incremental_loads,
)
from ledgerwind.ingest.inferred import (
    convert_csv,
    ingest_csv_inferred,
    read_csv_inferred,
)
from ledgerwind.ingest.multiline import assemble_multiline_records
from ledgerwind.ingest.quarantine import reprocess
from ledgerwind.ingest.rejoin import rejoined_records
from ledgerwind.layouts import NAMED_LAYOUTS
from ledgerwind.payments import select_fields
from ledgerwind.session import job_defaults
from ledgerwind.sources.datasets import (
    TABLE_LAYOUTS,
    read_by_layout,
    read_merged,
    read_table,
    table_path,
)
from ledgerwind.sources.versioned import VersionedTable
from ledgerwind.streaming.runner import await_queries
from tests.rows import (
    LINE_SCHEMA,
    make_csv_line,
    list_data_files,
    make_dataframe,
    parse_timestamp,
    make_payment_table,
    collect_sorted_rows,
    make_arrow_table,
    write,
)


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that writes a CSV directory per layout and loads them into `out` with the given settings."""

    def write_and_load(files_by_layout, **settings):
        config = {}
        for layout, files in files_by_layout.items():
            (tmp_path / layout).mkdir(exist_ok=True)
            for file_index, lines in enumerate(files):
                (tmp_path / layout / f"{file_index}.csv").write_text(
                    "\r\n".join([NAMED_LAYOUTS[layout].header, *lines])
                )
            paths = {
                "input_path": str(tmp_path / layout),
                "output_path": str(tmp_path / "out"),
            }
            config[layout] = {"layout": layout, **paths, **settings}
        (tmp_path / "load.json").write_text(json.dumps(config))
        return run_config(spark, str(tmp_path / "load.json"))

    return write_and_load


def make_load_with_rejects(base_dir):
    paths = (str(base_dir / "in"), str(base_dir / "out"))
    reject_options = {
        "on_error": OnError.REJECT,
        "rejects_path": str(base_dir / "rejects"),
    }
    return LoadConfig("general", *paths, NAMED_LAYOUTS["general_v2"], **reject_options)


def many_files(layout):
    return [
        [
            make_csv_line(
                layout, record_id=100 * file_index + n, program_year=2015 + n % 2
            )
            for n in range(20)
        ]
        for file_index in range(8)
    ]


def test_loads_both_layouts_into_one_dataset_within_file_limit(spark, tmp_path, load):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        load(
            {name: many_files(name) for name in ("general_v1", "general_v2")},
            partition={"type": "year", "count": 2},
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    output_df = read_merged(spark, str(tmp_path / "out"))
    assert (output_df.count(), len(output_df.columns)) == (320, 91)
    for year in (2015, 2016):
        assert 2 <= len(list_data_files(tmp_path / "out" / f"program_year={year}")) <= 4
    assert {
        name: df.count()
        for name, df in read_by_layout(spark, str(tmp_path / "out")).items()
    } == {"v1": 160, "v2": 160}


def test_unpartitioned_load_respects_file_limit_and_appends_on_each_run(
    spark, tmp_path, load
):
    for _ in range(2):
        load(
            {"general_v2": many_files("general_v2")},
            partition={"type": "default", "count": 3},
        )
    assert len(list_data_files(tmp_path / "out")) == 6
    assert spark.read.parquet(str(tmp_path / "out")).count() == 320


def test_malformed_lines_are_rejected_and_counts_reconcile(spark, tmp_path, load):
    lines = [
        make_csv_line(record_id=1),
        "",
        "short,line",
        make_csv_line(amount="n/a"),
        make_csv_line(paid_on="02/30/2016"),
        make_csv_line(record_id=2),
    ]
    counts = load({"general_v2": [lines]}, rejects_path=str(tmp_path / "rejects"))
    assert counts == {"general_v2": LineCounts(skipped=2, bad=3, good=2)}
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "record_id"
    ) == [(1,), (2,)]
    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert collect_sorted_rows(rejects_df, "reject_reason", "line_text") == [
        ("date", lines[4]),
        ("field_count", lines[2]),
        ("number", lines[3]),
    ]
    assert {
        (entry, file.rpartition("/")[2])
        for entry, file in collect_sorted_rows(rejects_df, "entry", "source_file")
    } == {("general_v2", "0.csv")}


def test_captures_rejects_when_file_names_contain_special_characters(spark, tmp_path):
    file_names = ["plain.csv", "with space [1].csv", "100%25 é.csv"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.csv").write_text(make_csv_line(record_id=1))
    for name in file_names:
        (tmp_path / "in" / name).write_text(name)
    run_load(spark, make_load_with_rejects(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejects")), "line_text"
    ) == [(name,) for name in sorted(file_names)]


@pytest.mark.parametrize("by_year", [True, False])
def test_incremental_load_is_exactly_once_across_reruns_and_crashes(
    spark, tmp_path, feed, stop_before, by_year
):
    load_configs = [
        replace(make_load_with_rejects(tmp_path), by_year=by_year, max_files=1)
    ]
    (tmp_path / "in").mkdir()

    def load_and_collect():
        await_queries(
            *start_incremental_loads(
                spark, load_configs, feed.checkpoint, interval=None
            )
        )
        return collect_sorted_rows(
            read_incremental_loads(spark, load_configs), "record_id", "program_year"
        )

    (tmp_path / "in" / "a.csv").write_text(
        "\n".join([make_csv_line(record_id=1, program_year=2016)] * 2 + ["short"])
    )
    assert load_and_collect() == [(1, 2016)] * 2
    (tmp_path / "in" / "b.csv").write_text(
        "\n".join([load_configs[0].layout.header, make_csv_line(record_id=2)])
    )
    with stop_before("move", "/batch="):
        load_and_collect()
    assert load_and_collect() == [(1, 2016), (1, 2016), (2, None)]
    feed.forget_last_commit()
    assert load_and_collect() == [(1, 2016), (1, 2016), (2, None)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejects" / "general")), "line_text"
    ) == [("short",)]

    # A staging directory left by a killed run was never committed, so reports must not read it.
    (tmp_path / "out" / "general" / "_draft-left").mkdir()
    shutil.copy(
        list_data_files(tmp_path / "out")[0],
        tmp_path / "out" / "general" / "_draft-left",
    )
    other_path = write(make_payment_table([{"record_id": 3}]), tmp_path / "other")
    assert (
        read_merged(spark, str(tmp_path / "out" / "general"), other_path).count() == 4
    )


def test_load_interrupted_after_writing_rejects_commits_no_records(
    spark, tmp_path, stop_before
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join([make_csv_line(record_id=1), "short"])
    )
    with stop_before("move", "/out"):
        run_load(spark, make_load_with_rejects(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejects")), "line_text"
    ) == [("short",)]
    run_load(spark, make_load_with_rejects(tmp_path))
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert (collect_sorted_rows(output_df, "record_id"), output_df.columns) == (
        [(1,)],
        NAMED_LAYOUTS["general_v2"].columns,
    )


def test_rejoins_records_split_across_any_number_of_lines(spark):
    def make_record_lines(record_id, note):
        line = make_csv_line(
            record_id=record_id,
            city="tube",
            payer='The "Best", Inc.',
            contextual_information=note,
        )
        return line.replace("tube", '5" tube').split("\n")

    head, tail = make_record_lines(4, "across,\nfiles")
    lines_by_file = {
        "a": [
            *make_record_lines(1, 'say "one",\ntwo'),
            *make_record_lines(2, "in,\nthree\nlines"),
            '5" kit',
            *make_record_lines(3, ",\n\n"),
            head,
        ],
        "b": [tail, head, tail + ",surplus"],
    }
    rows = [
        (file, 50_000 * index, line)
        for file, lines in lines_by_file.items()
        for index, line in enumerate(lines)
    ]
    lines_df = make_dataframe(
        spark, rows, "source_file string, line_id bigint, line_text string"
    )
    rejoined_df = rejoined_records(lines_df, NAMED_LAYOUTS["general_v2"])
    assert collect_sorted_rows(
        rejoined_df,
        "record_id",
        "line_id",
        "n_lines",
        "recipient_city",
        "contextual_information",
    ) == [
        (1, 0, 2, '5" tube', 'say "one", two'),
        (2, 100_000, 3, '5" tube', "in, three lines"),
        (3, 300_000, 3, '5" tube', ",  "),
    ]


def test_multiline_assembly_matches_character_level_reference_parser(spark):
    rng, rows, expected = random.Random(0), [], []
    for file in map(str, range(30)):
        state, pending = "start", []
        for line_id in range(40):
            line = "".join(rng.choices('",a', k=rng.randrange(6)))
            rows.append((file, line_id // 3, line_id, line))
            pending.append((line_id, line))
            for character in line:
                if state == "quoted":
                    state = "closed" if character == '"' else state
                elif character == '"' and state != "plain":
                    state = "quoted"
                else:
                    state = "start" if character == "," else "plain"
            if state != "quoted":
                expected.append(
                    (
                        file,
                        pending[0][0],
                        len(pending),
                        "\n".join(text for _, text in pending),
                        False,
                    )
                )
                state, pending = "start", []
        expected += [(file, line_id, 1, line, True) for line_id, line in pending]
    lines_df = make_dataframe(
        spark, rows, "source_file string, stretch int, line_id bigint, line_text string"
    )
    assert collect_sorted_rows(assemble_multiline_records(lines_df)) == sorted(expected)


def test_multiline_load_preserves_line_breaks_across_file_splits(spark, tmp_path):
    notes = [
        f'note "{record_id}",' + "\nmore" * (record_id % 7 * 60)
        for record_id in range(40)
    ]
    records = [
        make_csv_line(record_id=record_id, contextual_information=note)
        for record_id, note in enumerate(notes)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join([*records, make_csv_line(record_id=99) + '"never', "closed"])
    )
    with job_defaults(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert run_load(
            spark, replace(make_load_with_rejects(tmp_path), multiline=True)
        ) == LineCounts(0, 2, 40)
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(
        output_df, "record_id", "contextual_information"
    ) == list(enumerate(notes))
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "rejects")), "reject_reason"
        )
        == [("unclosed",)] * 2
    )


@pytest.mark.parametrize(
    "switches", [{}, {"header_names": True, "signed_integers": True}]
)
def test_header_names_and_signed_integers_are_opt_in(spark, tmp_path, switches):
    (tmp_path / "in.csv").write_text("1,2016\n-1,+2017\n1-,2016\n")
    paths = {f"{name}_path": str(tmp_path / name) for name in ("output", "rejects")}
    entry = {
        "schema": "Paid Count,Program_Year",
        "int_fields": [0, 1],
        "partition": {"type": "year"},
        **switches,
    }
    (tmp_path / "load.json").write_text(
        json.dumps({"any": {"input_path": str(tmp_path / "in.csv"), **paths, **entry}})
    )
    run_config(spark, str(tmp_path / "load.json"))
    output_df = spark.read.parquet(paths["output_path"])
    assert output_df.columns == (
        ["Paid Count", "Program_Year"] if switches else ["paid_count", "program_year"]
    )
    assert collect_sorted_rows(output_df) == (
        [(-1, 2017), (1, 2016)] if switches else [(1, 2016)]
    )


def test_reprocess_recovers_repairable_quarantined_lines_exactly_once(
    spark, tmp_path, stop_before
):
    repairable = make_csv_line(
        record_id=1, amount="$1,000.5 USD", program_year="FY2016", paid_on="5-Mar-2016"
    )
    lines = [
        repairable,
        repairable,
        make_csv_line(record_id=2, amount="$", paid_on="5.3.1999"),
    ]
    lines += [
        make_csv_line(amount="$5", paid_on="5-MAR-2016"),
        repairable + ",surplus",
        make_csv_line(record_id=3),
    ]
    write(
        make_arrow_table(
            [(line_id, "a", "v2", line) for line_id, line in enumerate(lines)],
            LINE_SCHEMA,
        ),
        tmp_path / "general_lines.parquet",
    )
    write(
        make_arrow_table([(0, "b", "v1", "short")], LINE_SCHEMA),
        tmp_path / "research_lines.parquet",
    )
    quarantine_path = str(tmp_path / "quarantine")
    dataset_path = str(tmp_path / "general")
    quarantine_landing_rejects(spark, str(tmp_path), quarantine_path)

    with stop_before("create_text", "/versions/"):
        reprocess(spark, quarantine_path, {"general": dataset_path})
    for _ in range(2):
        reprocess(spark, quarantine_path, {"general": dataset_path})
    expected = [(1, 2016, Decimal("1000.5"), parse_timestamp("2016-03-05"))] * 2 + [
        (2, None, None, parse_timestamp("2015-01-01"))
    ]
    assert (
        collect_sorted_rows(
            select_fields(
                read_merged(spark, dataset_path),
                "record_id",
                "program_year",
                "amount",
                "paid_on",
            )
        )
        == expected
    )
    assert collect_sorted_rows(
        VersionedTable(spark, quarantine_path).read(), "line_id", "reason", "line_text"
    ) == [
        (0, "field_count", "short"),
        (3, "date", lines[3]),
        (4, "field_count", lines[4]),
    ]


def test_load_succeeds_when_all_data_lines_are_rejected(spark, tmp_path, load):
    counts = load(
        {"general_v2": [["short,line"]]},
        rejects_path=str(tmp_path / "rejects"),
        partition={"type": "year", "count": 4},
    )
    assert counts == {"general_v2": LineCounts(skipped=1, bad=1, good=0)}
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 1


@pytest.mark.parametrize(
    "partition",
    [{"type": "year", "count": 4}, {"type": "default", "count": 4}, {"type": "year"}],
)
def test_empty_input_directory_loads_no_rows(tmp_path, load, partition):
    counts = load(
        {"general_v1": []}, rejects_path=str(tmp_path / "rejects"), partition=partition
    )
    assert counts == {"general_v1": LineCounts(skipped=0, bad=0, good=0)}


def test_strict_load_fails_without_committing_output(tmp_path, load):
    with pytest.raises(Exception, match=r"bad line \(number\)"):
        load(
            {
                "general_v2": [
                    [make_csv_line(record_id=1)],
                    [make_csv_line(amount="n/a")],
                ]
            }
        )
    assert [
        file
        for file in list_data_files(tmp_path / "out")
        if "_temporary" not in file.parts
    ] == []


def test_custom_layout_casts_fields_by_position(spark, tmp_path):
    (tmp_path / "in.csv").write_text("Name,7,8,1.5,2.5,31-12-2020\n")
    entry = {
        "input_path": str(tmp_path / "in.csv"),
        "output_path": str(tmp_path / "out"),
        "is_header_removed": True,
        "schema": "Name,Small,Large,Ratio,Price,Paid On",
        "int_fields": [1],
        "long_fields": [2],
        "float_fields": [3],
        "money_fields": [4],
        "datetime_fields": [5],
        "dates": {"first_year": 2018, "last_year": 2022, "fallback": "2020-01-01"},
    }
    (tmp_path / "load.json").write_text(json.dumps({"any": entry}))
    run_config(spark, str(tmp_path / "load.json"))
    output_df = spark.read.parquet(entry["output_path"])
    assert [dtype for _, dtype in output_df.dtypes] == [
        "string",
        "int",
        "bigint",
        "float",
        "decimal(18,2)",
        "timestamp",
    ]
    assert collect_sorted_rows(output_df) == [
        ("Name", 7, 8, 1.5, Decimal("2.50"), parse_timestamp("2020-12-31"))
    ]


@pytest.mark.parametrize("table", TABLE_LAYOUTS)
def test_declared_schema_matches_stored_table(spark, data_dir, table):
    stored_df = spark.read.parquet(table_path(data_dir, table))
    assert dict(read_table(spark, data_dir, table).dtypes) == dict(stored_df.dtypes)


def test_detects_row_layout_from_any_product_column(spark, tmp_path):
    write(
        make_payment_table(
            [{"record_id": 1, "name_of_drug_or_biological1": "a"}], "general_v1"
        ),
        tmp_path,
    )
    write(
        make_payment_table([{"record_id": 2, "product_name_3": "b"}], "general_v2"),
        tmp_path,
    )
    dfs_by_layout = read_by_layout(spark, str(tmp_path))
    assert {
        name: collect_sorted_rows(df, "record_id") for name, df in dfs_by_layout.items()
    } == {"v1": [(1,)], "v2": [(2,)]}


def test_layout_round_trips_through_config():
    layout = NAMED_LAYOUTS["research_v2"]
    entry = {"input_path": "a", "output_path": "b", **describe_layout(layout)}
    assert (entry["money_fields"], entry["datetime_fields"]) == ([157], [158])
    [parsed] = parse_config(json.dumps({"research": entry}))
    assert (parsed.layout, parsed.on_error, parsed.by_year) == (
        layout,
        OnError.FAIL,
        False,
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"int_fields": [2]},
        {"on_error": "reject"},
        {"on_error": "shrug"},
        {"partition": {"type": "year"}},
        {"partition": {"count": -1}},
        {"mode": "replace_years"},
        {"layout": "general_v9"},
        {"ouput_path": "b"},
    ],
)
def test_config_validation_error_identifies_invalid_entry(mistake):
    with pytest.raises(ValueError, match="entry 'second'"):
        entry = {"input_path": "a", "output_path": "b", "schema": "x,y"}
        parse_config(json.dumps({"first": entry, "second": entry | mistake}))


def test_schema_inference_uses_all_values_and_is_lossless(spark, tmp_path):
    header = "Id,Day,Big,Zip,Price,Mixed,Nothing"
    (tmp_path / "a [1].csv").write_text(
        f"{header}\n1,3/5/2019,1,01234,1.50,1,\n\n{header}\n2\n"
    )
    (tmp_path / "b.csv").write_text(
        f'{header}\n-3,5-3-2019,3000000000,98765,120.25,x,"",surplus\n'
    )
    df = read_csv_inferred(spark, str(tmp_path), date_fields=["Day"])
    expected_schema = "struct<Id:int,Big:bigint,Zip:string,Price:decimal(5,2),Mixed:string,Nothing:string,Day:date>"
    assert df.schema.simpleString() == expected_schema
    expected_date = datetime.date(2019, 3, 5)
    assert collect_sorted_rows(df) == [
        (-3, 3_000_000_000, "98765", Decimal("120.25"), "x", None, expected_date),
        (1, 1, "01234", Decimal("1.50"), "1", None, expected_date),
        (2, None, None, None, None, None, None),
    ]


def test_numbers_that_do_not_round_trip_remain_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Places,Zero,Tiny\n1.5,-0,0.0000001\n1.25,1,0.0000002\n"
    )
    assert collect_sorted_rows(read_csv_inferred(spark, str(tmp_path))) == [
        ("1.25", "1", "0.0000002"),
        ("1.5", "-0", "0.0000001"),
    ]


def test_non_integer_id_becomes_null_without_affecting_valid_ids(spark, tmp_path):
    lines = [
        NAMED_LAYOUTS["general_v2"].header,
        *(make_csv_line(record_id=raw_id) for raw_id in ("11", "12", "13.5")),
    ]
    write(
        make_arrow_table(
            [(line_id, "a", "v2", line) for line_id, line in enumerate(lines)],
            LINE_SCHEMA,
        ),
        tmp_path / "general_lines.parquet",
    )
    assert collect_sorted_rows(
        ingest_csv_inferred(spark, str(tmp_path)), "record_id"
    ) == [(None,), (11,), (12,)]


def test_conversion_overwrites_target_with_evenly_sized_files(spark, tmp_path):
    source = tmp_path / "csv"
    target = tmp_path / "parquet"
    source.mkdir()
    (source / "a.csv").write_text(
        "\n".join(["Date_of_Payment,Id", *(f"1/2/2016,{n}" for n in range(200))])
    )
    for _ in range(2):
        output_df = convert_csv(spark, str(source), str(target))
    assert output_df.columns == ["Id", "Date_of_Payment"]
    assert [pq.read_metadata(file).num_rows for file in list_data_files(target)] == [
        20
    ] * 10
    with pytest.raises(ValueError, match="overlaps"):
        convert_csv(spark, f"{source}/*.csv", str(tmp_path))


@pytest.mark.parametrize("dataset", ["general", "research"])
def test_example_configs_are_valid(dataset):
    load_configs = parse_config(
        (Path(__file__).parents[1] / "examples" / f"load_{dataset}.json").read_text()
    )
    assert [config.layout for config in load_configs] == [
        NAMED_LAYOUTS[f"{dataset}_{version}"] for version in ("v1", "v2")
    ]
