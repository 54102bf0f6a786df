"""Strict parsing and serialization of JSON message payloads."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwind.functions.dates import UTC

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "timeZone": UTC,
    "ignoreNullFields": "true",
}

# Randomize the sentinel field name so it cannot collide with a payload field.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def parse_json_object(payload: Column, schema_ddl: str) -> Column:
    """Parse a payload into a struct with the fields in `schema_ddl`; null unless it is exactly one JSON object.

    Missing fields and type mismatches become null without affecting other fields. `from_json` alone
    ignores trailing content and cannot distinguish malformed JSON from an empty object, so the
    payload is wrapped in a two-element array ending in a sentinel. Finding the sentinel in the
    second element confirms that the parser consumed the entire payload.
    """
    wrapped = F.concat(
        F.lit("["), payload.cast("string"), F.lit(f',{{"{_END_SENTINEL}":true}}]')
    )
    elements = F.from_json(
        wrapped,
        f"array<struct<{schema_ddl}, {_END_SENTINEL} boolean>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_valid_payload(parsed: Column) -> Column:
        return F.when(
            (F.size(parsed) == 2) & F.get(parsed, 1)[_END_SENTINEL], F.get(parsed, 0)
        )

    validated = F.transform(F.array(elements), extract_valid_payload)
    return F.get(
        F.transform(validated, lambda record: record.dropFields(_END_SENTINEL)), 0
    )


def parse_json_number(variant: Column, number_type: str) -> Column:
    """Cast a variant to `number_type`. Return null for anything but a JSON number, including quoted numbers."""
    return F.to_json(variant).try_cast(number_type)


def encode_json_object(record: Column) -> Column:
    """Serialize a struct to JSON, omitting null fields and writing timestamps in UTC with millisecond precision."""
    return F.to_json(record, _JSON_WRITE_OPTIONS)
