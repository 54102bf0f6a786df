import random
from collections import Counter

from ledgerwind.llm.quality import (
    BASE_POLICY,
    RULES,
    compute_rule_ablations,
    apply_policy,
    drop_rejected,
    quality_verdicts,
    evaluate_quality_rules,
    rule_mask,
)
from ledgerwind.llm.quality_sql import QUALITY_VERDICTS
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    collect_multiset,
    get_physical_plan,
    generate_text,
    uses_python_workers,
    extract_words,
)

CLEAN_TEXT = generate_text(1, 40)
SINGLE_VIOLATION_TEXTS = {
    "few_words": generate_text(2, 9),
    "repeated_passages": f"{CLEAN_TEXT} {generate_text(3, 6)} {generate_text(3, 6)}",
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "repeated_lines": f"menu\n{CLEAN_TEXT}\nmenu",
    "odd_word_length": CLEAN_TEXT.replace(" ", "extraordinarily "),
    "many_exclamations": CLEAN_TEXT.replace(" ", "! "),
}


def test_verdicts_match_sql(spark, data_dir):
    assert_matches_sql(quality_verdicts(spark, data_dir), QUALITY_VERDICTS, data_dir)


def test_edge_case_rows_match_sql(spark, odd_documents, tmp_path):
    odd_documents.select("doc_id", "text", "n_words").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_matches_sql(
        quality_verdicts(spark, str(tmp_path)), QUALITY_VERDICTS, tmp_path
    )


def test_metrics_match_hand_computed_values(documents):
    (row,) = evaluate_quality_rules(
        documents(["a b c d e\n \n#é😀|\n \na b c d e\nf\r"])
    ).collect()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (12, 15, 2, 1, 10)


def test_repeated_words_match_brute_force(documents):
    def count_repeated_words(words):
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        return len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(5)
            }
        )

    rng = random.Random(0)
    texts = [" ".join(rng.choices("aab", k=length % 40)) for length in range(200)] + [
        "a " * 5,
        "a " * 6,
    ]
    actual = collect_multiset(
        evaluate_quality_rules(documents(texts)), "doc_id", "n_repeat_words"
    )
    assert actual == Counter(
        (doc_id, count_repeated_words(extract_words(text)))
        for doc_id, text in enumerate(texts)
    )


def test_each_rule_sets_a_distinct_failure_bit(documents):
    failures = dict(
        collect_multiset(
            evaluate_quality_rules(
                documents([*SINGLE_VIOLATION_TEXTS.values(), CLEAN_TEXT])
            ),
            "doc_id",
            "failures",
        ).keys()
    )
    assert list(SINGLE_VIOLATION_TEXTS) == list(RULES)
    assert failures == {index: 1 << index for index in range(len(RULES))} | {
        len(RULES): 0
    }


def test_policies_and_ablations_need_only_failure_masks_and_word_counts(spark):
    symbols_mask, lines_mask, length_mask = map(
        rule_mask, ("many_symbols", "repeated_lines", "odd_word_length")
    )
    rows = [
        (0, 1),
        (symbols_mask, 20),
        (symbols_mask, 30),
        (lines_mask, 4),
        (lines_mask | length_mask, 50),
        (symbols_mask | 1, 6),
    ]
    rule_results_df = spark.createDataFrame(rows, "failures bigint, n_words bigint")
    assert [row.kept for row in apply_policy(rule_results_df).collect()] == [
        True,
        False,
        False,
        True,
        False,
        False,
    ]
    assert [
        row.kept for row in apply_policy(rule_results_df, BASE_POLICY).collect()
    ] == [True] * 5 + [False]
    assert set(collect_multiset(compute_rule_ablations(rule_results_df))) == {
        ("few_words", 1, 0, 0, symbols_mask | 1, symbols_mask | 1),
        ("many_symbols", 3, 2, 50, symbols_mask, symbols_mask | 1),
        ("repeated_lines", 2, 1, 50, lines_mask, lines_mask | length_mask),
        (
            "odd_word_length",
            1,
            1,
            50,
            lines_mask | length_mask,
            lines_mask | length_mask,
        ),
    }


def test_verdicts_agree_with_labels(spark, data_dir):
    verdicts_df = quality_verdicts(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    counts = collect_multiset(verdicts_df.filter("NOT base_failed"), "quality", "kept")
    assert counts[1, False] == 0 and counts[0, True] < 0.1 * counts[0, False]


def test_filtering_preserves_schema_and_computes_metrics_once(odd_documents):
    filtered_df = drop_rejected(odd_documents)
    assert filtered_df.dtypes == odd_documents.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        None: 2,
        8: 1,
        9: 2,
        10: 1,
        -11: 1,
        1 << 40: 1,
    }
    plan = get_physical_plan(filtered_df)
    assert (
        plan.count("xxhash64") == 1
        and "Exchange" not in plan
        and not uses_python_workers(filtered_df)
    )


def test_empty_input_returns_no_rows(documents):
    assert (
        compute_rule_ablations(evaluate_quality_rules(documents([]))).isEmpty()
        and drop_rejected(documents([])).isEmpty()
    )
