"""DuckDB SQL fragments over the standard tables, shared by the `*_sql` modules.

Those modules define each job's expected output as a reference query. Only the tests run these queries.
"""

from ledgerwind.layouts import SLOTS
from ledgerwind.payments import SHORT_NAMES

UTC_DAY = "CAST(make_timestamp(epoch_us(date_of_payment)) AS DATE)"


def published_sql(expr: str = "payment_publication_date") -> str:
    """Return SQL that parses an MM/dd/yyyy string as a date, yielding null for any other input."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                    THEN CAST(try_strptime({expr}, '%m/%d/%Y') AS DATE) END"""


def _distinct_non_empty_sql(exprs: list[str]) -> str:
    return f"list_distinct(list_filter([{', '.join(exprs)}], lambda v: v <> ''))"


def _payments_sql(source: str, *extra_names: str) -> str:
    aliases = [
        f"{column} AS {name}"
        for name, column in SHORT_NAMES.items()
        if name in _SHARED_NAMES or name in extra_names
    ]
    return f"SELECT *, {', '.join(aliases)}, {UTC_DAY} AS paid_day, {published_sql()} AS published FROM ({source})"


def _union_layouts_sql(dataset: str) -> str:
    return f"SELECT 'v1' AS layout, * FROM {dataset}_v1 UNION ALL BY NAME SELECT 'v2' AS layout, * FROM {dataset}_v2"


_SHARED_NAMES = (
    "amount",
    "paid_on",
    "payer",
    "physician_id",
    "specialty",
    "hospital_id",
    "hospital_name",
    "state",
)
_PRODUCTS = _distinct_non_empty_sql(
    [
        f"lower(trim({prefix}{slot}, ' '))"
        for prefix in (
            "name_of_drug_or_biological",
            "name_of_device_or_medical_supply",
            "product_name_",
        )
        for slot in SLOTS
    ]
)
_INVESTIGATORS = _distinct_non_empty_sql(
    [f"principal_investigator_{slot}_profile_id" for slot in SLOTS]
)

GENERAL = f"(SELECT *, {_PRODUCTS} AS products FROM ({_payments_sql(_union_layouts_sql('general'), 'nature')}))"

RESEARCH = f"""(SELECT *, {_INVESTIGATORS} AS investigators
    FROM ({_payments_sql(_union_layouts_sql('research'), 'study', 'pi1', 'pi2', 'pi3', 'pi4', 'pi5')}))"""

_WITH_REFRESH = """SELECT 'stored' AS origin, * FROM general_v2
    UNION ALL BY NAME SELECT 'refresh' AS origin, * FROM general_refresh"""

STORED_AND_REFRESH = f"({_payments_sql(_WITH_REFRESH)})"
