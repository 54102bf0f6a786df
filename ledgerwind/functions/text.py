"""Helpers for string columns where missing values are either null or the empty string."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks so special characters are safe in an expression."""
    return "`" + name.replace("`", "``") + "`"


def all_non_empty(*columns: Column | str) -> Column:
    """Return a predicate matching rows where none of the columns is null or empty."""
    return reduce(and_, (as_column(column) != "" for column in columns))


def empty_to_null(column: Column | str) -> Column:
    return F.nullif(as_column(column), F.lit(""))


def null_to_empty(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(""))


def distinct_non_empty(columns: Sequence[Column]) -> Column:
    """Return an array of the distinct values across the columns, excluding nulls and empty strings."""
    return F.array_except(
        F.array(*columns), F.array(F.lit(""), F.lit(None).cast("string"))
    )
