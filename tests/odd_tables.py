"""Generate a small dataset of edge cases: nulls, ties, duplicates, hot keys and malformed text.

All data is synthetic, and the malformed lines and payloads are intentional.
"""

import csv
import datetime
import json
import random
from pathlib import Path

import pyarrow as pa

from ledgerwind.layouts import NAMED_LAYOUTS, SLOTS
from tests.rows import (
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
    make_csv_line,
    parse_timestamp,
    make_json_record,
    make_payment_table,
    make_response,
    make_arrow_table,
    write,
)

_NAMES = [
    "Acme, Inc.",
    "acme inc",
    " Acme, Inc.",
    "Ärzte GmbH",
    'The "Best" Co',
    "back\\slash",
    "Zeta",
    "",
    None,
]
_IDS = ["1", "1", "1", "2", "10", "9", "007", "", None]
_SPECIALTIES = [
    "Medicine",
    "Medicine|Heart",
    "Medicine|Heart|Children",
    "Medicine|",
    "|Odd",
    "Surgery|Hands",
    "",
    None,
]
_AMOUNTS = [
    "10.00",
    "10.00",
    "-10.00",
    "0.00",
    "0.01",
    "90.00",
    "-90.00",
    "33.33",
    "1234567.89",
    None,
]
_DATES = [
    "2015-01-01",
    "2015-12-31",
    "2016-01-01",
    "2016-02-29",
    "2016-12-30",
    "2016-12-31",
    "2016-11-06T08:30",
    None,
]
_PUBLICATION_DATES = ["06/25/2017", "01/15/2018", "12/31/2017", "02/30/2018", "soon"]
_PRODUCTS = ["Alpha", " alpha ", "BETA", "Gamma, forte", "Délta", " ", "", "", None]

_RAW_AMOUNTS = [
    "1.005",
    "-0.005",
    "1,234.50",
    "+7",
    ".5",
    "5.",
    "12",
    "12",
    "",
    "1e3",
    "n/a",
    " 5",
    "9" * 17,
]
_RAW_DATES = [
    *[
        "03/25/2016",
        "25-03-2016",
        "3/5/2013",
        "31-12-2017",
        "02/29/2016",
        "003/025/2016",
        "",
    ]
    * 2,
    *[
        "02/29/2015",
        "02/30/2019",
        "2016-03-04",
        "03/25/16",
        "1/1/99999999999",
        "1-2/2016",
        "0/0/2016",
        "soon",
    ],
]
_MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    "7",
    "{}",
    "relay down",
    '{"a": 1',
    '{"a": 1} {"b": 2}',
    "{'a': 1}",
]


def _generate_payments(rng: random.Random, layout: str, count: int) -> pa.Table:
    versions = {}
    for _ in range(count):
        row = {
            "record_id": rng.randrange(count),
            "published": rng.choice(_PUBLICATION_DATES),
            "change_type": rng.choice(["NEW", "CHANGED", "DELETED", "deleted"]),
            "program_year": rng.choice([2013, 2015, 2015, 2016, 2017, 2018, None]),
            "amount": rng.choice(_AMOUNTS),
            "paid_on": rng.choice(_DATES),
            "nature": rng.choice(["Meal", "Meal", "Gift", "", None]),
            "dispute_status_for_publication": rng.choice(
                ["Yes", "No", "No", "yes", None]
            ),
            "hospital_id": rng.choice(["", "", None, "5"]),
            "state": rng.choice(["CA", "ca", "NY", "", None]),
        }
        for name in (
            "payer",
            "submitter_name",
            "hospital_name",
            "first_name",
            "last_name",
            "study",
            "city",
        ):
            row[name] = rng.choice(_NAMES)
        row |= {name: rng.choice(_IDS) for name in ("payer_id", "physician_id")}
        row |= {name: rng.choice(_SPECIALTIES) for name in ("specialty", "pi1", "pi2")}
        for slot in SLOTS:
            row[f"principal_investigator_{slot}_profile_id"] = rng.choice(
                [*_IDS, *[""] * 9, str(rng.randrange(99))]
            )
            for prefix in (
                "product_name_",
                "name_of_drug_or_biological",
                "name_of_device_or_medical_supply",
            ):
                row[f"{prefix}{slot}"] = rng.choice(_PRODUCTS)
        versions[row["record_id"], row["published"]] = row
    rows = list(versions.values())
    return make_payment_table(
        rows + rng.sample(rows, count // 10) + rows[:1] * (count // 3), layout
    )


def _lines(rng: random.Random, layout: str, count: int) -> list[str]:
    header = NAMED_LAYOUTS[layout].header
    lines = [header]
    for i in range(count):
        line = make_csv_line(
            layout,
            rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            record_id=rng.choice([i] * 12 + ["", "007", "-1", "9" * 20]),
            program_year=rng.choice([2016, 2017] * 6 + ["", "FY2016", "3000000000"]),
            amount=rng.choice(_RAW_AMOUNTS),
            paid_on=rng.choice(_RAW_DATES),
            payer=rng.choice(_NAMES),
            payer_id=rng.choice(_IDS),
            specialty=rng.choice(_SPECIALTIES),
            study=rng.choice([*_NAMES, "Change_Type"]),
            zip_code=rng.choice(["01234", "98765", ""]),
            context_of_research=rng.choice(['"', "a,", "", "x" * 21_000]),
        )
        malformed_lines = [
            line + ",extra",
            ",".join(line.split(",")[:20]),
            "",
            " ",
            "#",
            header,
            f'"Change_Type",{line}',
        ]
        lines.append(rng.choice([line] * 25 + malformed_lines))
    return [*lines, "," * 30_000, make_csv_line(layout, record_id=1) + '"']


def _generate_csv_export(rng: random.Random, layout: str) -> list[str]:
    header = NAMED_LAYOUTS[layout].header
    records = [header]
    for i in range(80):
        record = make_csv_line(
            layout,
            rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            record_id=rng.choice([i, -i, f"+{i}", ""]),
            program_year=rng.choice([2016, "+2017", -1, ""]),
            number_of_payments=rng.choice(
                [1, "+1", -2, "-0", "", "", "1-", "-1.5", " 1", 2**31]
            ),
            payer_id=rng.choice([7, -1, -(2**63), ""]),
            contextual_information=rng.choice(
                ["", "a,", "\n,\n", f'"x"\n{header}\n""', "a,\nb\\"]
            ),
        )
        records.append(
            rng.choice(
                [record] * 12
                + [record + ",extra", record.partition("\n")[0], f'5" Kit{record}']
            )
        )
    return "\n".join([*records, make_csv_line(layout) + '"never closed', ""]).split(
        "\n"
    )


def _generate_json_records(rng: random.Random, count: int) -> list[str | None]:
    records = []
    for _ in range(count):
        fields = {
            "record_id": rng.choice(
                ["1", "2", "3", "03", "", None, str(rng.randrange(50))]
            ),
            "published": rng.choice(_PUBLICATION_DATES),
            "change_type": rng.choice(["NEW", "DELETED"]),
            "payer": rng.choice(_NAMES),
            "payer_id": rng.choice([*_IDS, "unknown"]),
            "program_year": rng.choice(["2016", "FY2016", ""]),
            "amount": rng.choice(
                [
                    10,
                    0.125,
                    -3.5,
                    1234567.89,
                    1234567.9,
                    1e30,
                    "12.5",
                    "withheld",
                    True,
                    None,
                ]
            ),
            "paid_on": rng.choice(
                [
                    "2016-03-25T00:00:00.000Z",
                    "2016-03-25T05:30:00+05:30",
                    "2016-03-25",
                    "soon",
                ]
            ),
        }
        record = make_json_record(
            **{name: value for name, value in fields.items() if rng.random() > 0.1}
        )
        records.append(
            rng.choice(
                [record] * 12
                + [record[:-1], record + " x", f"[{record}]", f" {record} "]
            )
        )
    return (
        records + records[:1] * (count // 3) + rng.sample(records, 10) + _MALFORMED_JSON
    )


def _generate_readings(rng: random.Random, count: int) -> list[str | None]:
    start = int(parse_timestamp("2019-02-26T15:00").timestamp())
    readings = []
    for i in range(count):
        # Event times fall on or one second either side of five-minute marks to exercise exact window boundaries.
        epoch_seconds = (
            start
            + 300 * (i // 3 - rng.choice([0, 0, 0, 1, 30]))
            + rng.choice([0, 0, 0, 1, -1])
        )
        fields = {
            "location": rng.choice(["hot", "hot", "hot", "Hot", "köln", "", None]),
            "temp_c": rng.choice([10, 10.0, 15, 15.1, 4.9, -0.5, 20.1, "12.5", None]),
            "timestamp_s": rng.choice(
                [str(epoch_seconds)] * 20 + ["0", "1", "-5", "12345678901", "noon", ""]
            ),
        }
        readings.append(
            json.dumps(
                {name: value for name, value in fields.items() if rng.random() > 0.03}
            )
        )
    last_reading = {
        "location": "hot",
        "temp_c": 1,
        "timestamp_s": str(start + 3600 * (count // 36 + 1) + 600),
    }
    return [*readings, *_MALFORMED_JSON, json.dumps(last_reading)]


def _generate_responses(rng: random.Random, count: int) -> pa.Table:
    bodies = [
        make_response(value)
        for value in (11, 11.5, -2, 1e2, "12.5", "-3", "1e2", " 4", "n/a", None, [1])
    ]
    bodies += [
        '{"current_observation": 5}',
        '{"outlook": {"condition": {"temperature": 9}}}',
        make_response(1) + "x",
        None,
    ]
    rows = [
        (
            i,
            rng.choice(["hot", "köln", ""]),
            _add_seconds("2019-02-26T15:00", 300 * i + rng.choice([0, 0.999])),
            rng.choice(bodies),
        )
        for i in range(count)
    ]
    return make_arrow_table(rows, RESPONSE_SCHEMA)


def _add_seconds(start: str, seconds: float) -> datetime.datetime:
    return parse_timestamp(start) + datetime.timedelta(seconds=seconds)


def _make_topic_table(
    payloads: list[str | None], start: str, interval_seconds: float
) -> pa.Table:
    return make_arrow_table(
        [
            (i, _add_seconds(start, i // 4 * 4 * interval_seconds), payload)
            for i, payload in enumerate(payloads)
        ],
        MESSAGE_SCHEMA,
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    tables = {
        layout: _generate_payments(
            rng, layout, 240 if layout.startswith("general") else 60
        )
        for layout in NAMED_LAYOUTS
    }
    tables["general_refresh"] = _generate_payments(rng, "general_v2", 120)
    for dataset in ("general", "research"):
        lines = [
            (f"{dataset} [{version}] {file_index}.csv", version, line)
            for version in ("v1", "v2")
            for file_index in range(2)
            for line in _lines(rng, f"{dataset}_{version}", 60)
        ]
        tables[f"{dataset}_lines"] = make_arrow_table(
            [(line_id, *line) for line_id, line in enumerate(lines)], LINE_SCHEMA
        )
    tables["research_csv_topic"] = _make_topic_table(
        [*_lines(rng, "research_v2", 120), None], "2019-12-31T23:58", 2
    )
    tables["research_json_topic"] = _make_topic_table(
        _generate_json_records(rng, 120), "2019-12-31T23:58", 1.5
    )
    tables["weather_topic"] = _make_topic_table(
        _generate_readings(rng, 450), "2019-02-26T15:00", 100
    )
    tables["weather_responses"] = _generate_responses(rng, 120)
    export_lines = [
        (f"export {version}.csv", version, line)
        for version in ("v1", "v2")
        for line in _generate_csv_export(rng, f"general_{version}")
    ]
    tables["export_lines"] = make_arrow_table(
        [(line_id, *line) for line_id, line in enumerate(export_lines)], LINE_SCHEMA
    )
    return tables


def write_data_folder(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table as a directory of two Parquet files, distributing rows round-robin."""
    for name, table in tables.items():
        for part in range(2):
            write(
                table.take(pa.array(range(part, table.num_rows, 2), pa.int64())),
                output_dir / f"{name}.parquet",
            )
    return str(output_dir)
