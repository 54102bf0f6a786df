from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwind.llm.mixing import (
    Curriculum,
    allocate_capped_budget,
    mix_sources,
    plan_training,
    source_mix,
    build_tiered_curriculum,
    with_training_steps,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    generate_text,
    load_sample_documents,
    extract_words,
)

DOCUMENT_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def test_excess_budget_is_redistributed_within_source_caps():
    weights = np.array([5.0, 2, 1, 0])
    assert allocate_capped_budget(
        weights, np.array([10.0, 40, 900, 900]), 100
    ) == pytest.approx([10, 40, 50, 0])
    assert allocate_capped_budget(
        weights, np.array([1.0, 0, 3, 900]), 100
    ) == pytest.approx([1, 0, 3, 0])


def test_sampled_source_sizes_approximate_targets(spark, data_dir):
    docs = {row["doc_id"]: row for row in load_sample_documents(data_dir)}
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, data_dir).collect():
        doc = docs.pop(row.doc_id)
        assert row.size == len(extract_words(doc["text"])) and row.taken in (
            0,
            row.size,
            2 * row.size,
            3 * row.size,
        )
        rows_by_source[doc["source"]].append(row)
    assert not docs
    weights = dict(zip(sorted(rows_by_source), [5, 2, 1] * len(rows_by_source)))
    total_size = sum(row.size for rows in rows_by_source.values() for row in rows)
    for source, rows in rows_by_source.items():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert rows[0].target == pytest.approx(
            total_size * weights[source] / sum(weights.values())
        )
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.01)


def test_training_order_follows_curriculum(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id < 2000, 'early', 'late') AS source", "10 AS size"
    )
    curriculum = Curriculum(
        {"early": (1, 0.5, 0), "late": (0, 0.5, 1)}, moments=(0, 5, 10)
    )
    plan = plan_training(docs, curriculum, size=F.col("size")).collect()
    assert [row.position for row in plan] == pytest.approx(
        np.arange(4000) * 10 + 5, abs=10
    )
    is_early = np.array([row.document.source == "early" for row in plan])
    assert is_early.reshape(4, -1).mean(axis=1) == pytest.approx(
        [7 / 8, 5 / 8, 3 / 8, 1 / 8], abs=0.005
    )


def test_source_can_start_late_and_unlisted_source_is_excluded(documents):
    docs = documents(
        [(doc_id, "abc"[doc_id % 3], 1) for doc_id in range(300)], DOCUMENT_SIZE_SCHEMA
    )
    curriculum = Curriculum(
        {"a": (2, 2, 1, 1), "b": (0, 0, 1, 1)}, moments=(0, 0.5, 0.5, 1)
    )
    source_order = [
        row.source
        for row in mix_sources(
            docs, curriculum, size=F.col("size"), budget=200
        ).collect()
    ]
    assert Counter(source_order[:100]) == {"a": 100} and Counter(
        source_order[100:]
    ) == {"a": 50, "b": 50}


def test_small_source_is_capped_at_three_epochs_and_null_source_sorts_last(documents):
    docs = documents(
        [
            (0, "b", 10),
            (1, "Z", 2),
            (2, "empty", 0),
            *((n, None, 1) for n in range(3, 191)),
        ],
        DOCUMENT_SIZE_SCHEMA,
    )
    curriculum = build_tiered_curriculum(docs)
    assert list(curriculum.weights) == ["Z", "b", "empty", None]
    assert collect_multiset(
        mix_sources(docs, curriculum, size=F.col("size")), "source"
    ) == {("Z",): 3, ("b",): 3, (None,): 164}


def test_training_order_depends_on_seed_but_not_partitioning(documents):
    docs = documents(
        [(doc_id, "ab"[doc_id % 2], doc_id % 7) for doc_id in range(200)],
        DOCUMENT_SIZE_SCHEMA,
    )

    def get_training_order(df, seed):
        mixed_df = mix_sources(
            df, Curriculum({"a": (3, 1), "b": (1, 1)}), size=F.col("size"), seed=seed
        )
        return [row.doc_id for row in mixed_df.collect()]

    assert (
        get_training_order(docs, 0)
        == get_training_order(docs.repartition(7), 0)
        != get_training_order(docs, 1)
    )


def test_steps_restore_training_order_from_parquet(spark, documents, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id * 7 % 90), "abc"[doc_id % 3])
        for doc_id in range(120)
    ]
    docs = documents(rows, "doc_id bigint, text string, source string")
    mixed_df = mix_sources(docs, build_tiered_curriculum(docs))
    mixed_df.write.option("maxRecordsPerFile", 9).parquet(str(tmp_path / "mix"))
    stored_df = spark.read.parquet(str(tmp_path / "mix"))
    planned_order = [row.doc_id for row in mixed_df.collect()]
    assert [row.doc_id for row in stored_df.collect()] != planned_order
    assert collect_multiset(
        with_training_steps(stored_df), "step", "doc_id"
    ) == Counter(enumerate(planned_order))


def test_assigns_consecutive_steps_to_edge_case_and_in_memory_rows(
    odd_documents, documents
):
    for docs in (
        odd_documents,
        documents([(None, None), (1, ""), (1, "")]),
        documents([]),
    ):
        rows_with_steps = with_training_steps(docs).collect()
        assert Counter(row[:2] for row in rows_with_steps) == collect_multiset(
            docs, "doc_id", "text"
        )
        assert sorted(row.step for row in rows_with_steps) == list(
            range(len(rows_with_steps))
        )


def test_handles_edge_case_rows(odd_documents):
    curriculum = build_tiered_curriculum(odd_documents)
    plan = plan_training(odd_documents, curriculum).collect()
    assert Counter(row.document.doc_id for row in plan if not row.epoch) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(
        (row.position is None) == (row.taken == 0) and row.taken <= 3 * row.size
        for row in plan
    )
    mixed_df = mix_sources(odd_documents, curriculum)
    assert mixed_df.dtypes == odd_documents.dtypes
    assert mixed_df.collect() == [row.document for row in plan if row.taken]


def test_empty_input_returns_no_rows(documents):
    docs = documents([], "doc_id bigint, text string, source string")
    assert mix_sources(docs, build_tiered_curriculum(docs)).isEmpty()


def test_curriculum_requires_one_weight_per_schedule_point():
    with pytest.raises(ValueError):
        Curriculum({"a": (1, 2, 3)})
