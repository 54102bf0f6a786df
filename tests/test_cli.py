"""End-to-end CLI tests, from raw files to reports, archives and models."""

import json
import shlex

import pytest

from ledgerwind.cli import main
from ledgerwind.layouts import NAMED_LAYOUTS
from tests.rows import (
    LINE_SCHEMA,
    make_csv_line,
    list_data_files,
    collect_sorted_rows,
    make_arrow_table,
    write,
)


@pytest.fixture
def run(spark, tmp_path, odd_data_dir):
    """Return a CLI runner that expands ~ to the test's temp directory and @ to the edge-case data directory."""
    return lambda command: main(
        shlex.split(command.replace("~", str(tmp_path)).replace("@", odd_data_dir)),
        spark,
    )


def read_json_lines(directory):
    return [
        json.loads(line)
        for file in list_data_files(directory, "json")
        for line in file.read_text().splitlines()
    ]


def test_csv_to_reports_pipeline(spark, run, tmp_path, capsys):
    lines = [
        make_csv_line(
            record_id=n,
            program_year=2015 + n % 2,
            amount="1.25",
            payer="p",
            specialty="s",
        )
        for n in range(3)
    ]
    # The last line is intentionally malformed.
    (tmp_path / "in.csv").write_text(
        "\n".join([NAMED_LAYOUTS["general_v2"].header, *lines, lines[0], "short"])
    )
    paths = {
        f"{name}_path": str(tmp_path / file)
        for name, file in (
            ("input", "in.csv"),
            ("output", "general"),
            ("rejects", "bad"),
        )
    }
    (tmp_path / "load.json").write_text(
        json.dumps(
            {"new": {"layout": "general_v2", "partition": {"type": "year"}, **paths}}
        )
    )

    run("check lines ~/in.csv ~/failing --layout general_v2")
    assert [row["reason"] for row in read_json_lines(tmp_path / "failing")] == [
        "field_count"
    ]
    run("load ~/load.json")
    assert json.loads(capsys.readouterr().out) == {
        "new": {"skipped": 1, "bad": 1, "good": 4}
    }
    run("reload ~/load.json --entry new --year 2015")
    run("convert ~/in.csv ~/converted --files 2")
    run("compact ~/general ~/compacted")
    run("latest ~/general ~/latest")
    run("merge ~/general ~/current --totals ~/totals")
    run("history ~/general ~/latest ~/history")
    assert spark.read.parquet(str(tmp_path / "history")).count() == 3

    expected_totals = {
        "~/compacted": 3.75,
        "~/latest": 2.5,
        "~/current --read current": 2.5,
        "~/general ~/converted --read union": 7.5,
    }
    for source, total in expected_totals.items():
        run(f"report payer-specialty --year 2015 --output ~/report --general {source}")
        assert read_json_lines(tmp_path / "report") == [
            {"payer": "p", "specialty": "s", "total": total}
        ]


def test_rejoined_records_are_loaded_exactly_once(spark, run, tmp_path):
    # The record is intentionally split across two lines.
    fragments = make_csv_line(record_id=7, contextual_information="two\nlines").split(
        "\n"
    )
    write(
        make_arrow_table(
            [
                (line_id, "a.csv", "v2", fragment)
                for line_id, fragment in enumerate(fragments)
            ],
            LINE_SCHEMA,
        ),
        tmp_path / "landed",
    )
    config_entry = {
        "layout": "general_v2",
        "input_path": str(tmp_path / "mended"),
        "output_path": str(tmp_path / "general"),
    }
    (tmp_path / "load.json").write_text(json.dumps({"mended": config_entry}))

    run("rejoin ~/landed ~/mended --layout general_v2")
    for _ in range(2):
        run("load-new ~/load.json --checkpoint ~/checkpoint")
    loaded_df = spark.read.parquet(str(tmp_path / "general" / "mended"))
    assert collect_sorted_rows(loaded_df, "record_id", "contextual_information") == [
        (7, "two lines")
    ]


def test_csv_to_archive_pipeline(spark, run, tmp_path):
    (tmp_path / "header.csv").write_text(NAMED_LAYOUTS["general_v1"].header)
    (tmp_path / "in.csv").write_text(make_csv_line("general_v1", record_id=7))
    run("publish ~/header.csv ~/in.csv --topic ~/raw")
    run(
        "stream csv-to-json --once --topic ~/raw --to-topic ~/typed"
        " --header ~/header.csv --rejects ~/bad --checkpoint ~/c1"
    )
    run(
        "stream archive --once --topic ~/typed --header ~/header.csv --output ~/archive --checkpoint ~/c2 --grain day"
    )
    assert collect_sorted_rows(
        spark.read.orc(str(tmp_path / "archive")), "record_id"
    ) == [("7",)]
    assert list_data_files(tmp_path / "archive", "orc")[0].parent.name.startswith(
        "day="
    )

    for files in ("~/in.csv", ""):
        run(
            f"replay {files} --topic ~/raw2 --to-topic ~/typed2 --header ~/header.csv --output ~/replayed"
        )
        assert collect_sorted_rows(
            spark.read.orc(str(tmp_path / "replayed" / "archive")), "record_id"
        ) == [("7",)]


def test_responses_to_temperature_reports_pipeline(run, tmp_path):
    run(
        "stream observations --once --responses @/weather_responses.parquet --topic ~/readings --checkpoint ~/c1"
    )
    run(
        "stream hourly-average --once --topic ~/readings --output ~/hourly --checkpoint ~/c2 --zone UTC"
    )
    run(
        "stream feed-sessions --once --topic ~/readings --output ~/sessions --checkpoint ~/c3"
    )
    run("report daily-temperatures --topic ~/readings --output ~/daily")
    for output in ("hourly", "daily"):
        assert {row["location"] for row in read_json_lines(tmp_path / output)} == {
            "hot",
            "köln",
            "",
        }
    assert list_data_files(tmp_path / "sessions")


def test_training_and_scoring(spark, run, tmp_path):
    run("train segments --payments @/general_v1.parquet --model ~/segments.json")
    run(
        "score segments --payments @/general_v2.parquet --model ~/segments.json --output ~/scored"
    )
    assert {
        segment
        for segment, in collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "scored")), "segment"
        )
    } <= set(range(5))


@pytest.mark.parametrize("command", ["", "report", "stream", "report outliers"])
def test_help(run, command):
    with pytest.raises(SystemExit, match="0"):
        run(f"{command} --help")
