"""Parse JSON load configurations: an object with one named entry per directory of CSV files.

See the README for the settings supported in each entry.
"""

from __future__ import annotations

import datetime
import json
from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum
from typing import Any

from pyspark.sql import SparkSession

from ledgerwind.functions.dates import DateRepair
from ledgerwind.layouts import NAMED_LAYOUTS, FieldType, Layout
from ledgerwind.payments import PROGRAM_YEAR
from ledgerwind.sources import storage

_BOOLEAN_KEYS = ("header_names", "signed_integers", "multiline", "folders_are_files")
_ALLOWED_KEYS = {
    "input_path",
    "output_path",
    "rejects_path",
    "schema",
    "layout",
    "is_header_removed",
    "partition",
    "on_error",
    "mode",
    "empty_as",
    "line_end",
    "dates",
    *_BOOLEAN_KEYS,
    *(f"{kind}_fields" for kind in FieldType),
}


class OnError(StrEnum):
    """How a load handles invalid lines."""

    FAIL = "fail"
    REJECT = "reject"
    NULL = "null"


class WriteMode(StrEnum):
    """How a load handles existing rows in the target dataset."""

    APPEND = "append"
    REPLACE_YEARS = "replace_years"


@dataclass(frozen=True)
class LoadConfig:
    """Settings for loading one directory of CSV files into a target dataset."""

    name: str
    input_path: str
    output_path: str
    layout: Layout
    has_headers: bool = True
    by_year: bool = False
    max_files: int | None = None
    on_error: OnError = OnError.FAIL
    rejects_path: str | None = None
    mode: WriteMode = WriteMode.APPEND
    empty_as: str | None = ""
    line_end: str | None = None
    dates: DateRepair = DateRepair()
    header_names: bool = False
    signed_integers: bool = False
    multiline: bool = False
    folders_are_files: bool = False

    def __post_init__(self) -> None:
        if "/" in self.name:
            raise ValueError("a name cannot have a slash")
        if self.on_error is OnError.REJECT and not self.rejects_path:
            raise ValueError("rejecting lines needs a rejects_path")
        if self.by_year and PROGRAM_YEAR not in self.layout.columns:
            raise ValueError("partitioning by year needs a Program_Year field")
        if self.mode is WriteMode.REPLACE_YEARS and not self.by_year:
            raise ValueError(
                "replacing years needs a dataset that is partitioned by year"
            )
        if self.max_files is not None and self.max_files < 1:
            raise ValueError("the cap on files must be positive")

    @property
    def partition_by(self) -> list[str]:
        return [self.stored_as(PROGRAM_YEAR)] if self.by_year else []

    def stored_as(self, column: str) -> str:
        """Return the name of a decoded column in the output dataset."""
        return (
            self.layout.header_names.get(column, column)
            if self.header_names
            else column
        )


def read_config(spark: SparkSession, path: str) -> list[LoadConfig]:
    return parse_config(storage.read_text(spark, path))


def parse_config(text: str) -> list[LoadConfig]:
    """Parse the configured loads in order, validating every entry before any load runs."""
    loads = []
    for name, entry in json.loads(text).items():
        try:
            loads.append(_parse_entry(name, entry))
        except KeyError as exc:
            raise ValueError(f"entry {name!r}: {exc} is missing") from exc
        except ValueError as exc:
            raise ValueError(f"entry {name!r}: {exc}") from exc
    return loads


def describe_layout(layout: Layout) -> dict[str, Any]:
    """Serialize `layout` as config settings: its field names and the positions of its typed fields."""
    positions = {
        f"{kind}_fields": [
            position
            for position, name in enumerate(layout.fields)
            if layout.kinds.get(name) is kind
        ]
        for kind in FieldType
    }
    return {"schema": layout.header, **positions}


def _parse_entry(name: str, entry: Mapping[str, Any]) -> LoadConfig:
    if unknown_keys := set(entry) - _ALLOWED_KEYS:
        raise ValueError(f"unknown settings {sorted(unknown_keys)}")
    partition = entry.get("partition") or {}
    return LoadConfig(
        name=name,
        input_path=entry["input_path"],
        output_path=entry["output_path"],
        layout=_parse_layout(entry),
        has_headers=not entry.get("is_header_removed", False),
        by_year=partition.get("type", "default") != "default",
        max_files=partition.get("count") or None,
        on_error=OnError(
            entry.get("on_error", "reject" if entry.get("rejects_path") else "fail")
        ),
        rejects_path=entry.get("rejects_path"),
        mode=WriteMode(entry.get("mode", "append")),
        empty_as=entry.get("empty_as", ""),
        line_end=entry.get("line_end"),
        dates=_parse_dates(entry["dates"]) if "dates" in entry else DateRepair(),
        **{key: bool(entry.get(key)) for key in _BOOLEAN_KEYS},
    )


def _parse_layout(entry: Mapping[str, Any]) -> Layout:
    if "layout" not in entry:
        base_layout = Layout.from_header(entry["schema"])
    elif (base_layout := NAMED_LAYOUTS.get(entry["layout"])) is None:
        raise ValueError(f"unknown layout {entry['layout']!r}")
    field_types = dict(base_layout.kinds)
    for kind in FieldType:
        for position in entry.get(f"{kind}_fields", ()):
            if position not in range(len(base_layout.fields)):
                raise ValueError(
                    f"{kind}_fields names position {position} of {len(base_layout.fields)} fields"
                )
            field_types[base_layout.fields[position]] = kind
    return Layout(base_layout.fields, field_types)


def _parse_dates(dates: Mapping[str, Any]) -> DateRepair:
    return DateRepair(
        dates["first_year"],
        dates["last_year"],
        datetime.date.fromisoformat(dates["fallback"]),
    )
