"""Field layouts of the payment files and their stored column names."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from functools import cache

from ledgerwind.functions.numbers import MONEY
from ledgerwind.functions.text import quoted


class FieldType(StrEnum):
    """The data type used to parse a non-string field."""

    INT = "int"
    LONG = "long"
    FLOAT = "float"
    MONEY = "money"
    DATETIME = "datetime"


SQL_TYPES = {
    FieldType.INT: "int",
    FieldType.LONG: "bigint",
    FieldType.FLOAT: "float",
    FieldType.MONEY: MONEY,
    FieldType.DATETIME: "timestamp",
}

# Stored column names are the lowercased field names, with the longest abbreviated as follows.
_NAME_ABBREVIATIONS = (
    ("submitting_applicable_manufacturer_or_applicable_gpo_name", "submitter_name"),
    ("applicable_manufacturer_or_applicable_gpo_making_payment", "payer"),
    ("business_street_address", "address"),
    (r"(principal_investigator_\d_license_state)_code", r"\1"),
    ("number_of_payments_included_in_total_amount", "number_of_payments"),
    (
        "name_of_third_party_entity_receiving_payment_or_transfer_of_value",
        "name_of_third_party_entity",
    ),
    (
        "third_party_equals_covered_recipient_indicator",
        "third_party_equals_covered_recipient",
    ),
    ("_of_associated_covered_", "_of_"),
    ("indicate_drug_or_biological_or_device_or_medical_supply", "product_kind"),
    ("name_of_drug_or_biological_or_device_or_medical_supply", "product_name"),
)


@cache
def stored_name(field_name: str) -> str:
    """Normalize a field name to its stored column name. Stored names are returned unchanged."""
    name = re.sub(r"\W+", "_", field_name.strip().lower())
    for pattern, replacement in _NAME_ABBREVIATIONS:
        name = re.sub(pattern, replacement, name)
    return name


@dataclass(frozen=True)
class Layout:
    """The ordered fields of a CSV line or JSON message, and the types of its non-string fields."""

    fields: tuple[str, ...]
    kinds: Mapping[str, FieldType] = field(default_factory=dict)

    def __post_init__(self) -> None:
        columns = self.columns
        if not columns or "" in columns or len(set(columns)) < len(columns):
            raise ValueError(
                "a layout needs field names that are distinct and not empty"
            )
        if unknown := set(self.kinds) - set(self.fields):
            raise ValueError(
                f"typed fields are missing from the layout: {sorted(unknown)}"
            )

    @classmethod
    def from_header(
        cls, header: str, field_types: Mapping[str, FieldType] | None = None
    ) -> Layout:
        """Build a layout from the first line of `header`, ignoring `field_types` entries for absent fields."""
        fields = tuple(
            name.strip() for name in next(csv.reader(header.splitlines()), ())
        )
        return cls(
            fields,
            {
                name: field_type
                for name, field_type in (field_types or {}).items()
                if name in fields
            },
        )

    @property
    def header(self) -> str:
        return ",".join(self.fields)

    @property
    def columns(self) -> list[str]:
        return [stored_name(name) for name in self.fields]

    @property
    def header_names(self) -> dict[str, str]:
        """Mapping from stored column names to their original header names."""
        return dict(zip(self.columns, self.fields))

    @property
    def typed_columns(self) -> dict[str, FieldType]:
        return {
            stored_name(name): field_type for name, field_type in self.kinds.items()
        }


def merged_schema(layouts: Iterable[Layout], header_names: bool = False) -> str:
    """Return the merged DDL schema of all `layouts`. Reading with it avoids opening every file's footer."""
    types: dict[str, str] = {}
    for layout in layouts:
        names = layout.fields if header_names else layout.columns
        types |= zip(
            names,
            (SQL_TYPES.get(layout.kinds.get(name), "string") for name in layout.fields),
        )
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in types.items())


SLOTS = range(1, 6)


def _numbered(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(1, count + 1)]


def _prefixed(prefix: str, *suffixes: str) -> list[str]:
    return [f"{prefix}_{suffix}" for suffix in suffixes]


# Field groups in the published payment files. Names and order match the file headers.
_PERSON_FIELDS = ["Profile_ID", "First_Name", "Middle_Name", "Last_Name", "Name_Suffix"]
_STREET_FIELDS = _numbered("Business_Street_Address_Line", 2)
_LOCATION_FIELDS = ["City", "State", "Zip_Code", "Country", "Province", "Postal_Code"]
_PRACTICE_FIELDS = ["Primary_Type", "Specialty", *_numbered("License_State_code", 5)]

_LEADING_FIELDS = ["Change_Type", "Covered_Recipient_Type"]
_ENTITY_FIELDS = ["Noncovered_Recipient_Entity_Name"]
_RECIPIENT_FIELDS = [
    *_prefixed("Teaching_Hospital", "CCN", "ID", "Name"),
    *_prefixed("Physician", *_PERSON_FIELDS),
    *_prefixed("Recipient_Primary", *_STREET_FIELDS),
    *_prefixed("Recipient", *_LOCATION_FIELDS),
    *_prefixed("Physician", *_PRACTICE_FIELDS),
]
_INVESTIGATOR_FIELDS = [
    name
    for slot in SLOTS
    for name in _prefixed(
        f"Principal_Investigator_{slot}",
        *_PERSON_FIELDS,
        *_STREET_FIELDS,
        *_LOCATION_FIELDS,
        *_PRACTICE_FIELDS,
    )
]
_PAYER_FIELDS = [
    "Submitting_Applicable_Manufacturer_or_Applicable_GPO_Name",
    *_prefixed(
        "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment",
        "ID",
        "Name",
        "State",
        "Country",
    ),
]
_PAYMENT_FIELDS = ["Total_Amount_of_Payment_USDollars", "Date_of_Payment"]
_GENERAL_DETAIL_FIELDS = [
    "Number_of_Payments_Included_in_Total_Amount",
    "Form_of_Payment_or_Transfer_of_Value",
    "Nature_of_Payment_or_Transfer_of_Value",
    "City_of_Travel",
    "State_of_Travel",
    "Country_of_Travel",
    "Physician_Ownership_Indicator",
    "Third_Party_Payment_Recipient_Indicator",
    "Name_of_Third_Party_Entity_Receiving_Payment_or_Transfer_of_Value",
    "Charity_Indicator",
    "Third_Party_Equals_Covered_Recipient_Indicator",
    "Contextual_Information",
    "Delay_in_Publication_Indicator",
    "Record_ID",
    "Dispute_Status_for_Publication",
]
_RESEARCH_DETAIL_FIELDS = [
    "Form_of_Payment_or_Transfer_of_Value",
    *_numbered("Expenditure_Category", 6),
    "Preclinical_Research_Indicator",
    "Delay_in_Publication_Indicator",
    "Name_of_Study",
    "Dispute_Status_for_Publication",
    "Record_ID",
]
_PRODUCT_FIELDS = {
    "v1": [
        "Product_Indicator",
        *_numbered("Name_of_Associated_Covered_Drug_or_Biological", 5),
        *_numbered("NDC_of_Associated_Covered_Drug_or_Biological", 5),
        *_numbered("Name_of_Associated_Covered_Device_or_Medical_Supply", 5),
    ],
    "v2": [
        "Related_Product_Indicator",
        *(
            f"{name}_{slot}"
            for slot in SLOTS
            for name in (
                "Covered_or_Noncovered_Indicator",
                "Indicate_Drug_or_Biological_or_Device_or_Medical_Supply",
                "Product_Category_or_Therapeutic_Area",
                "Name_of_Drug_or_Biological_or_Device_or_Medical_Supply",
                "Associated_Drug_or_Biological_NDC",
            )
        ),
    ],
}
_PUBLICATION_FIELDS = ["Program_Year", "Payment_Publication_Date"]
_STUDY_FIELDS = [
    "ClinicalTrials_Gov_Identifier",
    "Research_Information_Link",
    "Context_of_Research",
]

# Messages cast only the amount and the date; stored datasets also cast the id and the year.
MESSAGE_FIELD_TYPES = {
    "Total_Amount_of_Payment_USDollars": FieldType.MONEY,
    "Date_of_Payment": FieldType.DATETIME,
}
STORED_FIELD_TYPES = {
    **MESSAGE_FIELD_TYPES,
    "Record_ID": FieldType.LONG,
    "Program_Year": FieldType.INT,
}


def _build_payment_layout(*field_groups: list[str]) -> Layout:
    return Layout(
        tuple(name for group in field_groups for name in group), STORED_FIELD_TYPES
    )


LAYOUTS: dict[str, dict[str, Layout]] = {
    "general": {
        version: _build_payment_layout(
            _LEADING_FIELDS,
            _RECIPIENT_FIELDS,
            _PAYER_FIELDS,
            _PAYMENT_FIELDS,
            _GENERAL_DETAIL_FIELDS,
            product_fields,
            _PUBLICATION_FIELDS,
        )
        for version, product_fields in _PRODUCT_FIELDS.items()
    },
    "research": {
        version: _build_payment_layout(
            _LEADING_FIELDS,
            _ENTITY_FIELDS,
            _RECIPIENT_FIELDS,
            _INVESTIGATOR_FIELDS,
            _PAYER_FIELDS,
            product_fields,
            _PAYMENT_FIELDS,
            _RESEARCH_DETAIL_FIELDS,
            _PUBLICATION_FIELDS,
            _STUDY_FIELDS,
        )
        for version, product_fields in _PRODUCT_FIELDS.items()
    },
}

NAMED_LAYOUTS = {
    f"{dataset}_{version}": layout
    for dataset, layouts in LAYOUTS.items()
    for version, layout in layouts.items()
}

RESEARCH_MESSAGE = Layout(LAYOUTS["research"]["v2"].fields, MESSAGE_FIELD_TYPES)
