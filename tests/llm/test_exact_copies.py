import pytest
from pyspark.sql import functions as F

from ledgerwind.llm.exact_copies import (
    drop_exact_duplicates,
    exact_copy_groups,
    find_exact_duplicates,
    sha256,
)
from ledgerwind.llm.exact_copies_sql import EXACT_COPY_GROUPS
from tests.compare import assert_matches_sql
from tests.llm.corpora import collect_multiset, get_physical_plan, uses_python_workers


def test_groups_match_sql(spark, data_dir):
    assert_matches_sql(exact_copy_groups(spark, data_dir), EXACT_COPY_GROUPS, data_dir)


def test_edge_case_rows_match_sql(spark, odd_documents, tmp_path):
    odd_documents.select("doc_id", "text", "digest").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_matches_sql(
        exact_copy_groups(spark, str(tmp_path)), EXACT_COPY_GROUPS, tmp_path
    )


@pytest.mark.parametrize("digest", [sha256, F.length])
def test_hash_collisions_do_not_merge_distinct_texts(documents, digest):
    docs = documents(["ab", "cd", "ab", "Ab", "ab ", None, ""])
    groups_df = find_exact_duplicates(docs, salts=2, digest=digest)
    expected = [
        (0, 2, 2),
        (1, 1, 1),
        (2, 2, 2),
        (3, 3, 1),
        (4, 4, 1),
        (5, 6, 2),
        (6, 6, 2),
    ]
    assert (
        sorted(
            collect_multiset(groups_df, "doc_id", "keep_id", "group_size").elements()
        )
        == expected
    )
    assert sorted(
        row.doc_id for row in drop_exact_duplicates(docs, digest=digest).collect()
    ) == [1, 2, 3, 4, 6]


def test_deduplication_keeps_one_complete_row_per_text(odd_documents):
    deduped_df = drop_exact_duplicates(odd_documents)
    assert deduped_df.dtypes == odd_documents.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        -11,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        10,
        12,
        1 << 40,
    ]
    assert set(collect_multiset(deduped_df, "digest", "rank", "`a.b c`", "tags.a")) == {
        ("x", "x", "x", 1)
    }


def test_deduplicates_identical_rows_and_preserves_null_text(documents):
    docs = documents([(1, "a"), (1, "a"), (2, None), (None, "b"), (None, "b")])
    assert collect_multiset(drop_exact_duplicates(docs)) == {
        (1, "a"): 1,
        (2, None): 1,
        (None, "b"): 1,
    }


def test_skewed_duplicate_group_is_distributed_across_tasks(spark, without_broadcasts):
    docs = spark.range(30_000, numPartitions=6).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, string(id), 'same') AS text"
    )
    groups_df = find_exact_duplicates(docs)
    assert collect_multiset(
        groups_df.filter("group_size > 1"), "keep_id", "group_size"
    ) == {(29_999, 20_000): 20_000}
    assert (
        "lane" in get_physical_plan(groups_df).partition("Join")[2].partition("\n")[0]
    )
    assert get_physical_plan(drop_exact_duplicates(docs)).count("Exchange") == 2
    assert not uses_python_workers(groups_df) and not uses_python_workers(
        drop_exact_duplicates(docs)
    )


def test_empty_input_returns_no_rows(documents):
    assert (
        find_exact_duplicates(documents([])).isEmpty()
        and drop_exact_duplicates(documents([])).isEmpty()
    )
