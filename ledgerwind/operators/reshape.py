"""Column transformations and unions of DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.functions.text import quoted


def union_aligned(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping columns in order of first appearance.

    Missing columns are filled with null. Conflicting types are widened, with string as the widest
    type, so no values are lost.
    """
    dfs = list(dfs)
    string_cols = {
        name.lower() for df in dfs for name, dtype in df.dtypes if dtype == "string"
    }

    def widen_to_string(df: DataFrame) -> DataFrame:
        cols_to_cast = [
            name
            for name, dtype in df.dtypes
            if dtype != "string" and name.lower() in string_cols
        ]
        return cast_columns(df, "string", *cols_to_cast)

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(widen_to_string, dfs),
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union with `union_aligned`, prepending a `label_col` column that names each row's source DataFrame."""
    return union_aligned(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def cast_columns(df: DataFrame, dtype: str, *columns: str) -> DataFrame:
    """Cast the given columns to `dtype`, preserving column order."""
    return (
        df.withColumns({name: F.col(quoted(name)).cast(dtype) for name in columns})
        if columns
        else df
    )


def as_doubles(df: DataFrame, *columns: str) -> DataFrame:
    """Cast exact decimal sums to double for output. Apply this last, after all ranking and comparisons."""
    return cast_columns(df, "double", *columns)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields."""
    return df.select(
        *(
            f"{quoted(name)}.*" if name == struct_col else quoted(name)
            for name in df.columns
        )
    )


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters use it.

    With plain `withColumn`, predicate pushdown copies the expression into each filter, which for
    JSON parsing multiplies the cost of the job. Wrapping it in a generator blocks the pushdown.
    """
    return df.withColumn(name, F.explode_outer(F.array(expression)))
