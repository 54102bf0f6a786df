from collections import Counter

import pytest

from corpus_pipeline import STAGES, mix_by_curriculum, run
from ledgerwind.llm.encoding import BYTE_BPE
from tests.llm.corpora import (
    collect_multiset,
    load_reference_tokenizer,
    generate_text,
    mutate_text,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_texts = [generate_text(seed, 100) for seed in range(40)]
    texts = [
        *clean_texts,
        "too short",
        clean_texts[3].replace(" ", "### "),
        clean_texts[0],
        mutate_text(clean_texts[1], 0, 1),
    ]
    rows = [
        (doc_id, text, "en", "books" if 2 <= doc_id < 7 else "web", len(text))
        for doc_id, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    id_counts_by_stage = []
    for name, stage in STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert set(collect_multiset(docs)) <= set(rows)
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    filtered, exact_deduped, near_deduped, mixed = id_counts_by_stage
    assert (
        filtered == Counter([*range(40), 42, 43])
        and filtered - exact_deduped == {0: 1}
        and exact_deduped - near_deduped == {43: 1}
    )
    assert (
        set(mixed) < set(near_deduped)
        and mixed.total() == 40
        and [mixed[doc_id] for doc_id in range(2, 7)] == [3] * 5
    )

    tokenizer = load_reference_tokenizer(BYTE_BPE)
    expected = {
        (doc_id, tuple(tokenizer.encode(texts[doc_id]).ids)): n
        for doc_id, n in mixed.items()
    }
    encoded_df = run(spark, str(tmp_path))
    assert collect_multiset(encoded_df, "doc_id", "ids") == expected
    planned_df = mix_by_curriculum(
        spark, spark.read.parquet(str(tmp_path / "minhash_near_dedup")), str(tmp_path)
    )
    assert collect_multiset(encoded_df, "step", "doc_id") == Counter(
        enumerate(row.doc_id for row in planned_df.collect())
    )


@pytest.mark.parametrize("name, stage", STAGES)
def test_each_stage_handles_edge_case_rows(spark, odd_documents, name, stage):
    result_df = stage(spark, odd_documents, "")
    assert -11 in {row.doc_id for row in result_df.collect()} or name == "source_mixing"
    assert result_df.dtypes == odd_documents.dtypes or name == STAGES[-1][0]


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert run(spark, str(tmp_path)).isEmpty()
