import random
from collections import Counter

import pytest

from ledgerwind.llm import linking
from ledgerwind.llm.near_copies import (
    drop_near_duplicates,
    find_near_duplicates,
    near_copy_groups,
)
from tests.llm.corpora import (
    collect_multiset,
    find_connected_components,
    generate_text,
    load_sample_documents,
    mutate_text,
    extract_words,
)


def brute_force_near_duplicates(texts, shingle_size, similarity_percent):
    def extract_shingles(text):
        words = extract_words(text.encode().lower().decode())
        return {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def meets_jaccard_threshold(left, right):
        overlap = len(shingles[left] & shingles[right])
        return overlap and 100 * overlap >= similarity_percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        )

    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    components = find_connected_components(shingles, meets_jaccard_threshold)
    return Counter(
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in components.items()
    )


def test_sample_documents_match_brute_force(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in load_sample_documents(data_dir)}
    assert collect_multiset(
        near_copy_groups(spark, data_dir)
    ) == brute_force_near_duplicates(texts, 3, 85)


def test_clusters_larger_than_a_block_match_brute_force(documents, without_broadcasts):
    base_text = generate_text(0, 150)
    mutation_chain = [generate_text(1, 150)]
    variants = [mutate_text(base_text, seed, 4) for seed in range(12)]
    for seed in range(25):
        mutation_chain.append(mutate_text(mutation_chain[-1], seed, 2))
    texts = [
        *mutation_chain,
        *(
            mutate_text(variants[seed % 12], 100 + seed, seed % 5)
            for seed in range(120)
        ),
    ]
    texts += [
        f"{generate_text(2, 60)} {generate_text(200 + seed, seed)}"
        for seed in range(30)
    ]
    random.Random(0).shuffle(texts)
    assert collect_multiset(
        find_near_duplicates(documents(texts), docs_per_block=8)
    ) == brute_force_near_duplicates(dict(enumerate(texts)), 5, 80)


def test_handles_threshold_boundary_and_short_texts(documents):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    word_counts = {"a": (22, 19), "b": (22, 18), "c": (2002, 1702), "d": (2002, 1701)}
    texts = [
        make_numbered_text(prefix, n_words)
        for prefix, pair in word_counts.items()
        for n_words in pair
    ]
    texts += [
        "One TWO",
        "one\ttwo\n",
        "two one",
        "É",
        "é",
        "x x x",
        "x x x x x",
        "x x",
        "p\xa0q",
        "p q",
        "",
        " ",
    ]
    actual = collect_multiset(find_near_duplicates(documents(texts), 3, 85))
    assert actual == brute_force_near_duplicates(dict(enumerate(texts)), 3, 85)
    assert sorted(doc_id for doc_id, _, _, is_kept in actual if not is_kept) == [
        1,
        5,
        9,
        14,
    ]


def test_dense_cluster_is_connected_without_cross_block_comparisons(
    documents, monkeypatch
):
    tile_row_counts = []
    original_remaining_tiles = linking._remaining_tiles

    def spy_remaining_tiles(*args):
        tiles_df = original_remaining_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(linking, "_remaining_tiles", spy_remaining_tiles)
    base_text = generate_text(0, 200)
    groups_df = find_near_duplicates(
        documents([mutate_text(base_text, seed, 1) for seed in range(600)]),
        docs_per_block=20,
    )
    assert collect_multiset(groups_df, "component_id") == {
        (0,): 600
    } and tile_row_counts == [0]


def test_handles_edge_case_rows(odd_documents):
    groups = collect_multiset(
        find_near_duplicates(odd_documents), "doc_id", "component_id", "kept"
    )
    retained_ids = [1, 2, 3, 4, 6, 7, None, None, 8, 9, -11, 12]
    duplicate_rows = [(5, 4, False), (10, 9, False), (1 << 40, -11, False)]
    assert groups == Counter(
        [*((doc_id, doc_id, True) for doc_id in retained_ids), *duplicate_rows]
    )
    deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.dtypes == odd_documents.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [*retained_ids, 9]
    )


def test_different_texts_with_same_id_return_one_row(documents):
    assert collect_multiset(
        find_near_duplicates(documents([(1, "a b"), (1, "c d")]))
    ) == {(1, 1, 1, True): 1}


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(documents([])).isEmpty()


def test_rejects_out_of_range_similarity_percent(documents):
    with pytest.raises(ValueError):
        find_near_duplicates(documents([]), similarity_percent=0)
