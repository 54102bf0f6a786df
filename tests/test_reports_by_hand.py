"""Tests that compare reports on small synthetic payment datasets with hand-calculated results."""

from datetime import date

from ledgerwind.maintenance.versions import field_changes, restatements
from ledgerwind.payments import AMOUNT, PAID_ON
from ledgerwind.plans.anomalies import reversals_with_originals
from ledgerwind.plans.payers import year_over_year
from ledgerwind.plans.physicians import current_details
from ledgerwind.plans.research import sponsor_payments
from tests.rows import collect_sorted_rows

EARLY = "12/31/2016"
MIDDLE = "06/25/2017"
LATE = "01/15/2018"


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def test_reversals(payments):
    columns = "record_id payer_id physician_id amount paid_on published"
    v1_rows = table(
        columns,
        (1, "p", "a", 10, "2016-01-01", EARLY),
        (2, "p", "a", 10, "2016-02-01", EARLY),
        (3, "p", "a", 10, "2016-02-01", EARLY),
        (4, "p", "a", 10, "2016-02-20", EARLY),
        (4, "p", "a", 11, "2016-02-20", LATE),
    )
    v2_rows = table(
        columns,
        (5, "p", "a", -10, "2016-03-01", EARLY),
        (6, "p", "a", 10, "2016-03-02", EARLY),
        (7, "p", "b", -10, "2016-03-01", EARLY),
        (8, "p", "a", -10, "2016-01-01", EARLY),
        (9, "", "a", -10, "2016-03-01", EARLY),
    )
    result_df = reversals_with_originals(
        {"v1": payments(v1_rows, "general_v1"), "v2": payments(v2_rows)}
    )
    expected = [(5, 3, 29), (7, None, None), (8, 1, 0)]
    assert (
        collect_sorted_rows(
            result_df, "record_id", "original_record_id", "days_between"
        )
        == expected
    )


def test_physician_directory(payments):
    columns = "record_id physician_id first_name last_name city paid_on"
    v1_rows = table(
        columns,
        (9, "a", "Ann", "Lee", "Elm", "2016-05-01"),
        (1, "b", "", "Ray", "Ash", None),
    )
    v2_rows = table(
        columns,
        (2, "a", "Ann", "Lee-Fox", "Oak", "2016-05-01"),
        (10, "a", "A.", "Lee", "Fir", None),
        (1, "b", None, "Ray", "Yew", None),
        (3, "", "No", "Id", "Elm", None),
    )
    result_df = current_details(
        {"v1": payments(v1_rows, "general_v1"), "v2": payments(v2_rows)}
    )
    expected = [("a", "Ann", "Lee", "Elm", 3), ("b", None, "Ray", "Yew", 1)]
    assert (
        collect_sorted_rows(
            result_df, "physician_id", "first_name", "last_name", "city", "n_names"
        )
        == expected
    )


def test_year_over_year(payments):
    rows = table(
        "payer_id program_year physician_id amount",
        ("p", 2013, "a", -40),
        ("p", 2013, "b", 20),
        ("p", 2014, "a", 5),
        ("p", 2014, "a", 5),
        ("p", 2014, "c", None),
        ("p", 2016, "a", 1),
        ("p", None, "a", 1),
        ("q", 2014, "", None),
    )
    assert collect_sorted_rows(year_over_year(payments(rows))) == [
        ("p", 2013, -20, None, None, 2, 0),
        ("p", 2014, 10, -20, 150, 2, 1),
        ("p", 2016, 1, None, None, 1, 0),
        ("q", 2014, None, None, None, 0, 0),
    ]


def test_sponsor_payments(payments):
    research_rows = table(
        "payer_id principal_investigator_1_profile_id principal_investigator_4_profile_id amount paid_on",
        ("p", "a", "a", 100, "2015-01-01"),
        ("p", "b", "a", 200, "2015-06-01"),
    )
    general_rows = table(
        "payer_id physician_id amount paid_on",
        ("p", "a", 1, "2013-12-31"),
        ("p", "a", 2, "2014-01-01"),
        ("p", "a", 4, "2015-06-01"),
        ("p", "a", 8, "2015-06-02"),
        ("q", "a", 16, "2015-01-01"),
        ("p", "b", 32, "2014-01-01"),
    )
    result_df = sponsor_payments(
        payments(general_rows), payments(research_rows, "research_v2")
    )
    assert collect_sorted_rows(result_df) == [
        ("p", "a", date(2015, 1, 1), date(2015, 6, 1), 300, 2, 6)
    ]


def test_field_changes(payments):
    columns = "record_id published change_type payer amount paid_on"
    stored_rows = table(
        columns,
        *((record_id, MIDDLE, "NEW", "", 5, None) for record_id in (1, 2, 3)),
        (1, EARLY, "NEW", "x", 4)
    )
    refresh_rows = table(
        columns,
        (1, LATE, "CHANGED", None, 5.5, "2016-03-25"),
        (2, MIDDLE, "CHANGED", "same day", 5, None),
        (3, LATE, "DELETED", "gone", 5, None),
        (4, LATE, "NEW", "new", 5, None),
    )
    assert collect_sorted_rows(
        field_changes(payments(stored_rows), payments(refresh_rows))
    ) == [
        (1, PAID_ON, None, "2016-03-25 00:00:00"),
        (1, "payer_name", "", None),
        (1, AMOUNT, "5.00", "5.50"),
    ]


def test_restatements(payments):
    columns = "record_id published change_type program_year amount"
    stored_rows = table(
        columns,
        (1, EARLY, "NEW", 2015, 10),
        (1, EARLY, "NEW", 2015, 10),
        (2, EARLY, "NEW", 2015, 20),
    )
    refresh_rows = table(
        columns,
        (1, MIDDLE, "CHANGED", 2016, 11),
        (2, LATE, "DELETED", 2015, 20),
        (3, LATE, "NEW", 2016),
    )
    assert collect_sorted_rows(
        restatements(payments(stored_rows), payments(refresh_rows))
    ) == [
        (2015, date(2016, 12, 31), 2, 30, 30),
        (2015, date(2017, 6, 25), 1, 20, -10),
        (2015, date(2018, 1, 15), 0, 0, -20),
        (2016, date(2017, 6, 25), 1, 11, 11),
        (2016, date(2018, 1, 15), 2, 11, 0),
    ]
