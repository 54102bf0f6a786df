"""Column helpers for payment tables: aliases, repeating groups and version ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.functions.text import distinct_non_empty
from ledgerwind.layouts import SLOTS
from ledgerwind.operators.ranking import first_per_key

AMOUNT = "total_amount_of_payment_usdollars"
PAID_ON = "date_of_payment"
PUBLICATION = "payment_publication_date"
PROGRAM_YEAR = "program_year"
DELETED = "DELETED"

# Maps the column aliases used in reports to stored column names.
SHORT_NAMES = {
    "amount": AMOUNT,
    "paid_on": PAID_ON,
    "payer": "payer_name",
    "physician_id": "physician_profile_id",
    "first_name": "physician_first_name",
    "middle_name": "physician_middle_name",
    "last_name": "physician_last_name",
    "specialty": "physician_specialty",
    "hospital_id": "teaching_hospital_id",
    "hospital_name": "teaching_hospital_name",
    "recipient_type": "covered_recipient_type",
    "street": "recipient_primary_address_line1",
    "city": "recipient_city",
    "state": "recipient_state",
    "zip_code": "recipient_zip_code",
    "form": "form_of_payment_or_transfer_of_value",
    "nature": "nature_of_payment_or_transfer_of_value",
    "study": "name_of_study",
    **{f"pi{slot}": f"principal_investigator_{slot}_specialty" for slot in SLOTS},
}

_PRODUCT_NAME_COLUMNS = [
    f"{prefix}{slot}"
    for prefix in (
        "name_of_drug_or_biological",
        "name_of_device_or_medical_supply",
        "product_name_",
    )
    for slot in SLOTS
]


def field(name: str) -> Column:
    """Return a column by its alias or stored name."""
    return F.col(SHORT_NAMES.get(name, name))


def select_fields(payments: DataFrame, *columns: str | Column) -> DataFrame:
    """Select columns, resolving `SHORT_NAMES` aliases and keeping them as the output column names."""
    return payments.select(
        *(
            field(column).alias(column) if isinstance(column, str) else column
            for column in columns
        )
    )


def investigator_ids() -> Column:
    """Return the distinct investigator ids of a research payment across all slots."""
    return distinct_non_empty(
        [F.col(f"principal_investigator_{slot}_profile_id") for slot in SLOTS]
    )


def product_names(payments: DataFrame) -> Column:
    """Return the distinct product names of a payment in either layout, trimmed and lowercased."""
    available_columns = set(payments.columns)
    return distinct_non_empty(
        [
            F.lower(F.trim(name))
            for name in _PRODUCT_NAME_COLUMNS
            if name in available_columns
        ]
    )


def published() -> Column:
    """Parse a record version's publication date, returning null if it does not match MM/dd/yyyy."""
    return F.try_to_date(F.col(PUBLICATION), "MM/dd/yyyy")


def version_order() -> list[Column]:
    """Return sort keys that order versions oldest first. Unparseable dates sort first, by their raw string."""
    return [published(), F.col(PUBLICATION)]


def is_deleted() -> Column:
    return F.col("change_type").eqNullSafe(DELETED)


def latest_versions(
    payments: DataFrame,
    keys: Sequence[str] = ("record_id",),
    tie_break: Sequence[Column] = (),
) -> DataFrame:
    """Keep the latest published version of each record. `tie_break` orders rows with the same publication date."""
    return first_per_key(
        payments, keys, [*(key.desc() for key in version_order()), *tie_break]
    )
