import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerwind.llm.language import (
    document_languages,
    identify_languages,
    learn_profiles,
)
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, load_sample_documents

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def rank_ngrams(text, profile_size):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    sorted_ngrams = sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(sorted_ngrams[:profile_size])}


def test_distances_match_brute_force(documents, data_dir):
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in load_sample_documents(data_dir)[:60]
    ]
    docs = documents(rows, LABELLED_SCHEMA)
    predictions = {
        row.doc_id: row
        for row in identify_languages(docs, learn_profiles(docs, 200), 80).collect()
    }
    langs = sorted({lang for _, _, lang in rows})
    profiles = {
        lang: rank_ngrams(
            " ".join(text for _, text, label in rows if label == lang), 200
        )
        for lang in langs
    }
    for doc_id, text, _ in rows:
        doc_profile = rank_ngrams(text, 80)
        distance, lang = min(
            (
                sum(
                    abs(rank - ranks[ngram]) if ngram in ranks else 200
                    for ngram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        assert (predictions[doc_id].lang_pred, predictions[doc_id].score) == (
            lang,
            pytest.approx(1 - distance / 200 / len(doc_profile)),
        )


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mislabelled_df = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 4 = 2, 'leak', lang)")
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    counts = collect_multiset(
        document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        sum(n for (lang, predicted), n in counts.items() if lang == predicted)
        > 0.97 * counts.total()
        > 200
    )
    assert all(predicted != "leak" for _, predicted in counts)


def test_scores_full_text_and_breaks_ties_by_language_name(documents):
    profiles = learn_profiles(
        documents(
            [(1, "abab ba", "b"), (2, "abab ba", "a"), (3, "xyxy yx", "x")],
            LABELLED_SCHEMA,
        )
    )
    predictions_df = identify_languages(
        documents(["abab " * 5_000 + "xyxy " * 20_000, "ABAB"]),
        profiles,
        profile_size=5,
    )
    assert set(collect_multiset(predictions_df, "doc_id", "lang_pred")) == {
        (0, "x"),
        (1, "a"),
    }


def test_handles_edge_case_rows(odd_documents):
    predictions = identify_languages(
        odd_documents, learn_profiles(odd_documents)
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {row.doc_id: row.score for row in predictions if row.lang_pred == "und"} == {
        1: 0,
        2: 0,
        3: 0,
        6: 0,
    }
    assert all(
        row.lang_pred in ("en", "xx", "und") and 0 <= row.margin <= row.score <= 1
        for row in predictions
    )


def test_empty_training_set_predicts_undetermined_language(documents):
    profiles = learn_profiles(documents([], LABELLED_SCHEMA))
    assert collect_multiset(identify_languages(documents(["text"]), profiles)) == {
        (0, "und", 0, 0): 1
    }
    assert identify_languages(documents([]), profiles).isEmpty()
