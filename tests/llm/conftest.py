"""Fixtures for the corpus operators. All text generated by these tests is synthetic."""

import pytest

from tests.llm.corpora import COLLIDING_COLUMNS, EDGE_CASE_ROWS


@pytest.fixture
def documents(spark):
    """Return a factory for three-partition DataFrames built from `(doc_id, text)` pairs or from texts numbered from 0."""

    def make_documents_df(rows, schema="doc_id bigint, text string"):
        rows = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return spark.createDataFrame(rows, schema).repartition(3)

    return make_documents_df


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory):
    """Return `EDGE_CASE_ROWS` as a DataFrame, with extra columns whose names collide with those the operators use."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    docs = spark.createDataFrame(
        EDGE_CASE_ROWS, "doc_id bigint, text string, lang string, source string"
    )
    extra_columns = (f"'x' AS `{name}`" for name in COLLIDING_COLUMNS)
    docs.selectExpr("*", *extra_columns, "map('a', 1) AS tags").coalesce(
        3
    ).write.parquet(path)
    return spark.read.parquet(path)
