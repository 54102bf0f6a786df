"""Tests for layouts and for parsing CSV fields, numbers, dates and JSON. All malformed inputs are synthetic."""

import csv
import datetime
import itertools
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerwind.functions.dates import (
    DateRepair,
    extract_calendar_parts,
    to_local_date,
    parse_date,
    parse_epoch_seconds,
    parse_iso_instant,
)
from ledgerwind.functions.numbers import parse_digits, parse_float, parse_money
from ledgerwind.functions.payloads import parse_json_number, parse_json_object
from ledgerwind.ingest.decode import (
    CORRUPT_LINE,
    REASON,
    decode_lines,
    filter_record_lines,
    split_fields,
)
from ledgerwind.layouts import NAMED_LAYOUTS, FieldType, Layout, stored_name
from tests.rows import make_dataframe, parse_timestamp, collect_sorted_rows

SMALL_LAYOUT = Layout(
    ("Change_Type", "Id", "Amount", "Day"),
    {"Id": FieldType.INT, "Amount": FieldType.MONEY, "Day": FieldType.DATETIME},
)


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input string to its expected value."""

    def assert_mapping(column_fn, expected):
        input_df = make_dataframe(spark, [(text,) for text in expected], "text string")
        assert (
            dict(collect_sorted_rows(input_df.select("text", column_fn(F.col("text")))))
            == expected
        )

    return assert_mapping


def make_lines_df(spark, *lines):
    return make_dataframe(spark, list(enumerate(lines)), "n int, line_text string")


@pytest.mark.parametrize(
    ("name", "width"), list(zip(NAMED_LAYOUTS, (65, 75, 166, 176)))
)
def test_layouts_match_csv_headers_and_parquet_schemas(data_dir, name, width):
    layout, (dataset, version) = NAMED_LAYOUTS[name], name.split("_")
    lines = pq.read_table(
        f"{data_dir}/{dataset}_lines.parquet", filters=[("layout", "=", version)]
    ).sort_by("line_id")
    assert len(layout.fields) == width
    assert Layout.from_header(lines["line_text"][0].as_py()).fields == layout.fields
    assert sorted(layout.columns) == sorted(
        pq.read_schema(f"{data_dir}/{name}.parquet").names
    )
    assert [stored_name(column) for column in layout.columns] == layout.columns


@pytest.mark.parametrize("header", ["", "a,A", "a,,b"])
def test_layout_rejects_empty_or_duplicate_field_names(header):
    with pytest.raises(ValueError):
        Layout.from_header(header)


def test_split_fields_handles_quotes_commas_and_backslashes(spark):
    expected = {
        '"Acme, Inc.",x': ("Acme, Inc.", "x"),
        '"a ""b""",x': ('a "b"', "x"),
        'a"b, "c"': ('a"b', ' "c"'),
        'a\\,"b\\"': ("a\\", "b\\"),
        'x,"never closed, at all': ("x", "never closed, at all"),
        'x,"': ("x", None),
        'x,""""': ("x", '"'),
        '"",': (None, None),
        "#a, ": ("#a", " "),
        f'x,"{"," * 50_000}"': ("x", "," * 50_000),
    }
    fields_df = split_fields(make_lines_df(spark, *expected), ["a", "b"])
    assert [
        row[1:] for row in collect_sorted_rows(fields_df, "n", "a", "b", CORRUPT_LINE)
    ] == [(*pair, None) for pair in expected.values()]


def test_split_fields_matches_csv_module_on_short_lines(spark):
    # Exclude lines with text after a closing quote, since CSV parsers disagree on how to handle them.
    field_pattern = '(?:"(?:[^"]|"")*+(?:"|$)|[^",][^,]*|)'
    candidates = (
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a,"\\ ', repeat=length)
    )
    lines = [
        line
        for line in candidates
        if re.fullmatch(f"{field_pattern}(?:,{field_pattern})*", line)
    ]
    fields_df = split_fields(make_lines_df(spark, *lines), ["a", "b"])
    actual = {
        line: None if corrupt_line else [a or "", b or ""]
        for line, a, b, corrupt_line in collect_sorted_rows(
            fields_df, *fields_df.columns[1:]
        )
    }
    expected = {
        line: fields if len(fields := next(csv.reader([line]))) == 2 else None
        for line in lines
    }
    assert {
        line: fields for line, fields in actual.items() if fields != expected[line]
    } == {}


def test_wrong_field_count_preserves_line_in_corrupt_column(spark):
    lines = ["a", "a,b,c", " ", "," * 100_000]
    assert collect_sorted_rows(
        split_fields(make_lines_df(spark, *lines), ["a", "b"]), "n", CORRUPT_LINE
    ) == list(enumerate(lines))


def test_header_detection_uses_only_first_field(spark):
    lines_df = make_lines_df(
        spark,
        "Change_Type,Id",
        '"Change_Type","Id"',
        "",
        None,
        "NEW,Change_Type",
        "Change_Types,1",
    )
    assert collect_sorted_rows(filter_record_lines(lines_df, SMALL_LAYOUT), "n") == [
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(
        filter_record_lines(lines_df, SMALL_LAYOUT, has_headers=False), "n"
    ) == [(0,), (1,), (4,), (5,)]


def test_rejection_reason_precedence(spark):
    lines_df = make_lines_df(
        spark,
        "NEW,1,2,3/4/2015",
        "NEW,x,y",
        "NEW,x,2,y",
        "NEW,1,x,",
        "NEW,1,2,02/30/2016",
        ",,,",
    )
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            decode_lines(lines_df, SMALL_LAYOUT), "n", REASON
        )
    ]
    assert reasons == [None, "field_count", "number", "number", "date", None]


@pytest.mark.parametrize("empty_as", ["", None, "unknown"])
def test_empty_text_is_filled_but_empty_numbers_are_null(spark, empty_as):
    decoded_df = decode_lines(
        make_lines_df(spark, ",,,", '"","","",""'), SMALL_LAYOUT, empty_as=empty_as
    )
    assert (
        collect_sorted_rows(decoded_df, *SMALL_LAYOUT.columns)
        == [(empty_as, None, None, None)] * 2
    )


def test_parses_money(check):
    valid = {
        "1,234.50": "1234.50",
        "1234567.89": "1234567.89",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "+7": "7.00",
    }
    invalid = dict.fromkeys(
        ["", "n/a", "$5.00", "1e3", " 5", "5\n", "9" * 17, "-", None]
    )
    check(
        parse_money, {text: Decimal(amount) for text, amount in valid.items()} | invalid
    )


def test_parses_integers_and_floats(check):
    check(
        lambda text: parse_digits(text, "int"),
        {
            "007": 7,
            "2147483647": 2**31 - 1,
            "2147483648": None,
            "-1": None,
            "1.0": None,
        },
    )
    check(
        parse_float,
        {
            "1,234.5": 1234.5,
            "1e3": 1000.0,
            "1234567.89": 1234567.875,
            "NaN": None,
            "1f": None,
        },
    )


def test_parses_dates_with_repair(check):
    valid = dict.fromkeys(
        ["03/25/2016", "25-03-2016", "3/25/2016"], parse_timestamp("2016-03-25")
    )
    repaired = dict.fromkeys(
        ["03/25/2019", "03/25/16", "2016-03-04", "99/99/1", "1/1/" + "9" * 30],
        parse_timestamp("2015-01-01"),
    )
    check(
        DateRepair().parse,
        valid
        | repaired
        | dict.fromkeys(["", None, "02/30/2016", "25/03/2016", "3/2016", "1-2/2016"]),
    )
    check(
        DateRepair(2019, 2019, datetime.date(2000, 2, 3)).parse,
        {
            "1/2/2019": parse_timestamp("2019-01-02"),
            "1/2/2016": parse_timestamp("2000-02-03"),
        },
    )


def test_parses_dates_without_repair(check):
    expected_date = datetime.date(2019, 3, 5)
    check(
        parse_date,
        {"03/05/2019": expected_date, "5-3-2019": expected_date}
        | dict.fromkeys(["2019-03-05", "3/5/19", "2/30/2019", "003/5/2019"]),
    )
    check(
        lambda text: parse_date(text, ["d.M.yyyy", "yyyy-MM-dd"]),
        {"5.3.2019": expected_date, "2019-03-05": expected_date, "3/5/2019": None},
    )


def test_parses_epoch_and_iso_timestamps(check):
    check(
        parse_epoch_seconds,
        {
            "0": parse_timestamp("1970-01-01"),
            "1551294684": parse_timestamp("2019-02-27T19:11:24"),
            "-1": None,
            "1" * 11: None,
        },
    )
    iso_variants = [
        "2016-03-25T00:00:00.000Z",
        "2016-03-25T05:30:00+05:30",
        "2016-03-25T00:00",
        "2016-03-25",
    ]
    check(
        parse_iso_instant,
        dict.fromkeys(iso_variants, parse_timestamp("2016-03-25"))
        | dict.fromkeys(["2016", "2016-02-30", "now"]),
    )


def test_calendar_parts_use_specified_time_zone(check):
    def make_formatter(time_zone):
        return lambda text: F.concat_ws(
            " ",
            *extract_calendar_parts(
                parse_iso_instant(text), ["day", "hour", "minute"], time_zone
            ).values(),
        )

    # In the session time zone, the first wall-clock time falls in a DST gap and the second instant in a DST overlap.
    check(
        make_formatter("UTC"),
        {"2016-03-13T02:30Z": "13 2 30", "2016-11-06T09:30Z": "6 9 30"},
    )
    check(
        make_formatter("Asia/Kolkata"),
        {"2016-03-13T18:29Z": "13 23 59", "2016-03-13T18:30Z": "14 0 0"},
    )
    check(
        lambda text: to_local_date(parse_iso_instant(text)),
        {"1969-12-31T23:59:59.5Z": datetime.date(1969, 12, 31)},
    )


def test_payload_must_be_single_json_object(check):
    valid = dict.fromkeys(["{}", ' {"a": "x"} ', '{"a": [1], "other": {"b": 2}}'], True)
    invalid = [
        "",
        "null",
        "7",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}]',
        '{"a": 1},null]',
        "{'a': 1}",
        '{"a": NaN}',
        None,
    ]
    check(
        lambda text: parse_json_object(text, "a double").isNotNull(),
        valid | dict.fromkeys(invalid, False),
    )


def test_parse_json_object_matches_json_module_on_mutated_payloads(check):
    def parse_with_stdlib(text):
        try:
            parsed = json.loads(text)
        except ValueError:
            return None
        if isinstance(parsed, dict):
            return {"a": parsed["a"] if type(parsed.get("a")) in (int, float) else None}
        return None

    valid_payload = '{"s": "x\\n", "a": -1.5e1, "o": {"l": [true, null]}}'
    insertions = ["", *'{}[],:"\\0.-e \t\n']
    mutated_payloads = {
        valid_payload[:i] + insertion + valid_payload[i + delete_count :]
        for i in range(len(valid_payload) + 1)
        for insertion in insertions
        for delete_count in (0, 1, 99)
    }
    check(
        lambda text: parse_json_object(text, "a double"),
        {text: parse_with_stdlib(text) for text in mutated_payloads},
    )


def test_only_json_numbers_parse_as_amounts(check):
    def parse_amount(text):
        return parse_json_number(
            parse_json_object(text, "a variant")["a"], "decimal(18,2)"
        )

    valid = {
        '{"a": 1234567890123456.785}': Decimal("1234567890123456.79"),
        '{"a": 1e3}': Decimal(1000),
    }
    check(
        parse_amount,
        valid
        | dict.fromkeys(
            ['{"a": "12.5"}', '{"a": true}', '{"a": null}', '{"a": 1e30}', "{}"]
        ),
    )
