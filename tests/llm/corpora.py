"""Synthetic test data and simple reference implementations for verifying the corpus operators."""

import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from ledgerwind.llm.corpus import WORD_PATTERN, tokenizer_path


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def mutate_text(text, seed, n_changes):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c", "en", "web"),
    (4, "Word", "en", None),
    (5, "word  ", "en", "books"),
    (6, "12 + 34 = 46 $$$", None, "web"),
    (
        7,
        "Ünï 😀 中文\u00a0text\x00 it's <|endoftext|> e\u0301\x1c\n\n\u3000end",
        "xx",
        "é",
    ),
    (None, generate_text(1, 40), "en", "web"),
    (None, generate_text(1, 40), "en", "books"),
    (8, generate_text(1, 40), "en", "web"),
    (9, generate_text(2, 60), "en", "books"),
    (9, generate_text(2, 60), "en", "books"),
    (10, generate_text(2, 60), "en", "web"),
    (-11, generate_text(3, 40_000), "en", "web"),
    (1 << 40, generate_text(3, 40_000) + " more", "en", "books"),
    (12, "a" * 30_000, "en", "web"),
]

COLLIDING_COLUMNS = (
    *(
        "row",
        "rank",
        "digest",
        "salt",
        "lane",
        "lanes",
        "kept",
        "keep_id",
        "size",
        "document",
        "queue",
        "position",
    ),
    *(
        "node",
        "variant",
        "component",
        "doc",
        "ids",
        "n_words",
        "n_tokens",
        "failures",
        "score",
        "others",
        "a.b c",
    ),
    *("step", "path", "file", "first", "_metadata"),
)


def load_sample_documents(data_dir):
    return pq.read_table(Path(data_dir) / "documents.parquet").to_pylist()


def load_reference_tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def extract_words(text):
    return re.findall(WORD_PATTERN, text or "")


def collect_multiset(df, *columns):
    """Collect a DataFrame into a Counter of row tuples for order-independent comparison."""
    rows = df.select(*columns).collect() if columns else df.collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def find_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = {node: node for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] != components[right] and has_edge(left, right):
            min_label, max_label = sorted((components[left], components[right]))
            components |= {
                node: min_label
                for node, label in components.items()
                if label == max_label
            }
    return components


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df):
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
