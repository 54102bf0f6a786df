"""Helpers for building small test inputs. All names, amounts and malformed text in the tests are synthetic."""

import csv
import datetime
import io
import json
import uuid
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwind.layouts import NAMED_LAYOUTS, RESEARCH_MESSAGE
from ledgerwind.payments import AMOUNT, PAID_ON, PUBLICATION, SHORT_NAMES

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
MESSAGE_SCHEMA = pa.schema(
    {"message_id": pa.int64(), "broker_ts": TIMESTAMP_TYPE, "payload": pa.binary()}
)
RESPONSE_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "location_name": pa.string(),
        "fetched_at": TIMESTAMP_TYPE,
        "response_body": pa.string(),
    }
)
LINE_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "source_file": pa.string(),
        "layout": pa.string(),
        "line_text": pa.string(),
    }
)

_STORED_TYPES = {
    "record_id": pa.int64(),
    "program_year": pa.int32(),
    AMOUNT: pa.decimal128(18, 2),
    PAID_ON: TIMESTAMP_TYPE,
}
_COLUMN_ALIASES = {**SHORT_NAMES, "published": PUBLICATION}


def parse_timestamp(text: str) -> datetime.datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=datetime.UTC)


def _resolve_column_aliases(values: dict) -> dict:
    return {_COLUMN_ALIASES.get(name, name): value for name, value in values.items()}


def make_payment_table(rows: list[dict], layout: str = "general_v2") -> pa.Table:
    """Build a payments table from aliased columns. Ids auto-increment; omitted columns with no default are null."""
    schema = pa.schema(
        {
            name: _STORED_TYPES.get(name, pa.string())
            for name in NAMED_LAYOUTS[layout].columns
        }
    )
    records = []
    for record_id, row in enumerate(rows, 1):
        values = {
            "record_id": record_id,
            "change_type": "NEW",
            PUBLICATION: "06/25/2018",
            **_resolve_column_aliases(row),
        }
        if values.get(AMOUNT) is not None:
            values[AMOUNT] = Decimal(str(values[AMOUNT]))
        if values.get(PAID_ON) is not None:
            values[PAID_ON] = parse_timestamp(values[PAID_ON])
        records.append(values)
    return pa.Table.from_pylist(records, schema)


def write(table: pa.Table, directory: Path) -> str:
    """Add a Parquet file atomically so a running stream never reads a partial file. Return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    temp_path = directory / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(table, temp_path)
    temp_path.rename(directory / temp_path.name[1:])
    return str(directory)


def make_csv_line(
    layout: str = "general_v2", quoting: int = csv.QUOTE_MINIMAL, **values
) -> str:
    fields = {"change_type": "NEW", **_resolve_column_aliases(values)}
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(
        fields.get(name, "") for name in NAMED_LAYOUTS[layout].columns
    )
    return buffer.getvalue()


def make_json_record(**values) -> str:
    column_to_field = dict(zip(RESEARCH_MESSAGE.columns, RESEARCH_MESSAGE.fields))
    return json.dumps(
        {
            column_to_field[name]: value
            for name, value in _resolve_column_aliases(values).items()
        }
    )


def make_reading(location: str, event_time: str, temp_c: float) -> str:
    return json.dumps(
        {
            "location": location,
            "temp_c": temp_c,
            "timestamp_s": str(int(parse_timestamp(event_time).timestamp())),
        }
    )


def make_response(temperature) -> str:
    return json.dumps(
        {"current_observation": {"condition": {"temperature": temperature}}}
    )


def make_dataframe(spark, rows: list[tuple], schema: str):
    """Create a DataFrame from `rows` with a few partitions. Using Arrow avoids starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(make_arrow_table(rows, arrow_schema))


def make_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(directory, suffix: str = "parquet") -> list[Path]:
    return sorted(Path(directory).rglob(f"part-*.{suffix}"))
