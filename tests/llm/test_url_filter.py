"""Tests for URL filtering. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from ledgerwind.llm.url_filter import (
    ALLOW,
    BLOCK,
    SITE_RULES,
    classify_urls,
    mine_rules,
    page_verdicts,
    create_site_rules,
)
from tests.llm.corpora import collect_multiset, generate_text

LABELLED_SCHEMA = "url string, verdict string"
RULE_SCHEMA = "tokens array<string>, verdict string, support bigint, confidence double"


def parse_url(url):
    match = re.search(r"://([^/?#]*)([^?#]*)([^#]*)", url or "")
    return (
        (match[1].encode().lower().decode(), match[2], match[3])
        if match
        else ("", "", "")
    )


def tokenize_url(url):
    parts = zip(("host", "path", "query"), parse_url(url))
    return {
        f"{name}:{word}"
        for name, part in parts
        for word in re.findall(r"[^\W\d_]+", part.lower())
    }


def match_site_rule(url):
    host, path, _ = parse_url(url)
    matches = [
        (len(rule), rule, verdict)
        for verdict, rule in SITE_RULES
        if f".{host}".endswith(f".{rule.partition('/')[0]}")
        and path.startswith(rule[rule.index("/") :])
    ]
    return max(matches, default=(0, None, None))[1:]


def brute_force_rules(labelled, min_support_count, min_confidence):
    """Compute each rule's support and confidence by counting every subset of every URL's tokens."""
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in labelled:
        tokens = tokenize_url(url)
        subsets = [
            frozenset(subset)
            for size in range(len(tokens))
            for subset in combinations(tokens, size + 1)
        ]
        itemset_counts.update(subsets)
        rule_counts.update((subset, verdict) for subset in subsets)
    rules = {
        rule: (n, n / itemset_counts[rule[0]])
        for rule, n in rule_counts.items()
        if n >= min_support_count
    }
    strong_rules = {
        rule: metrics for rule, metrics in rules.items() if metrics[1] >= min_confidence
    }
    return {
        (tokens, verdict): metrics
        for (tokens, verdict), metrics in strong_rules.items()
        if not any(
            other_tokens < tokens
            and other_verdict == verdict
            and other_metrics[1] >= metrics[1]
            for (other_tokens, other_verdict), other_metrics in strong_rules.items()
        )
    }


def test_mined_rules_match_brute_force(spark, without_broadcasts):
    rng, labelled = random.Random(0), []
    for i in range(400):
        host = rng.choice(["free", "news", "shop"])
        path = rng.choice(["bets", "sport", "pills"])
        is_spam = (host, path) == ("free", "bets") or (
            path == "pills" and rng.random() < 0.9
        )
        labelled.append(
            (
                f"http://{host}.test/{path}/{i % 50}?{rng.choice('ab')}",
                BLOCK if is_spam else ALLOW,
            )
        )
    df = spark.createDataFrame(
        [*labelled, (None, BLOCK), ("http://free.test/", None)], LABELLED_SCHEMA
    )
    mined = {
        (frozenset(row.tokens), row.verdict): row[2:]
        for row in mine_rules(df, 0.03, 0.8).collect()
    }
    assert mined == brute_force_rules(labelled, 12, 0.8)
    assert (frozenset({"host:free", "path:bets"}), BLOCK) in mined and (
        frozenset({"host:free"}),
        BLOCK,
    ) not in mined


def test_sample_pages_match_brute_force(spark, data_dir):
    urls = dict(
        spark.read.parquet(f"{data_dir}/pages.parquet")
        .select("page_id", "url")
        .collect()
    )
    labelled = [
        (url, match_site_rule(url)[1])
        for url in set(urls.values())
        if match_site_rule(url)[0]
    ]
    rules = brute_force_rules(labelled, 5, 0.95)

    def build_expected_row(page_id, url):
        matches = [
            (c, n, verdict)
            for (tokens, verdict), (n, c) in rules.items()
            if tokens <= tokenize_url(url)
        ]
        rule, verdict = match_site_rule(url)
        return (
            page_id,
            *parse_url(url)[:2],
            rule,
            verdict or max(matches, default=(ALLOW,))[-1],
        )

    verdicts = collect_multiset(page_verdicts(spark, data_dir).drop("evidence"))
    assert verdicts == Counter(build_expected_row(*page) for page in urls.items())
    assert {verdict for *_, rule, verdict in verdicts if rule is None} == {ALLOW, BLOCK}


def test_site_rules_handle_edge_case_urls(spark):
    cases = {
        "https://WWW.Example.NET/en/1?x=/de/": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "ftp://net/": ("net", "/", "net/", BLOCK),
        "http://a.net?/": ("a.net", "", None, ALLOW),
        "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
        "http://planet/#a://b.net/": ("planet", "/", None, ALLOW),
        "\n://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", ALLOW),
        "x://a.net/"
        + "long/" * 20_000: ("a.net", "/" + "long/" * 20_000, "net/", BLOCK),
        "x://" + "a." * 20_000 + "net/": ("a." * 20_000 + "net", "/", "net/", BLOCK),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(page_id, url, "x", "x") for url in cases for page_id in (None, 1, 1)]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, verdict string, host string"
    )
    classified_df = classify_urls(
        pages_df, create_site_rules(spark), spark.createDataFrame([], RULE_SCHEMA)
    ).drop("evidence")
    assert collect_multiset(classified_df) == Counter(
        (page_id, *cases[url]) for page_id, url, *_ in rows
    )


def test_site_rules_override_mined_rules_and_ties_resolve_to_block(spark):
    rules = [
        (["host:a"], ALLOW, 9, 1.0),
        (["path:b", "host:a"], BLOCK, 9, 1.0),
        (["path:c"], BLOCK, 99, 0.96),
    ]
    urls = ["x://a/b", "x://a/c", "x://z/c", "x://a.org/fr/b", "x://z/b"]
    pages_df = spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    )
    classified_df = classify_urls(
        pages_df,
        create_site_rules(spark),
        spark.createDataFrame(rules, RULE_SCHEMA),
        default="unknown",
    )
    assert [row.verdict for row in sorted(classified_df.collect())] == [
        BLOCK,
        ALLOW,
        BLOCK,
        ALLOW,
        "unknown",
    ]


@pytest.mark.parametrize("basket_size", [0, 3])
def test_mined_rules_are_independent_of_basket_size(spark, basket_size):
    rng, labelled = random.Random(1), []
    for _ in range(300):
        words = {word for word in ("free", "bets", "now", "news") if rng.random() < 0.6}
        is_spam = {"free", "bets", "now"} <= words or rng.random() < 0.05
        labelled.append(
            (f"http://test/{'/'.join(sorted(words))}", BLOCK if is_spam else ALLOW)
        )
    rules = mine_rules(
        spark.createDataFrame(labelled, LABELLED_SCHEMA), 0.02, 0.8, basket_size
    ).collect()
    mined = {(frozenset(row.tokens), row.verdict): row[2:] for row in rules}
    assert mined == brute_force_rules(labelled, 6, 0.8) and len(mined) == len(rules)
    assert (frozenset({"path:free", "path:bets", "path:now"}), BLOCK) in mined


def test_mines_all_rules_with_heavily_duplicated_long_url(spark):
    path = generate_text(1, 60).replace(" ", "/")
    long_url_rows = [(f"http://a/{path}?b", BLOCK)] * 50 + [(f"http://z/{path}", ALLOW)]
    rows = long_url_rows + [("http://a/", ALLOW), ("http://z/?b", ALLOW)] * 4
    mined = {
        frozenset(row.tokens): row[1:]
        for row in mine_rules(spark.createDataFrame(rows, LABELLED_SCHEMA)).collect()
    }
    path_tokens = tokenize_url(f"http:///{path}")
    pairs = [
        {"host:a", "query:b"},
        *({token, other} for token in path_tokens for other in ("host:a", "query:b")),
    ]
    assert mined == {
        frozenset({"host:z"}): (ALLOW, 5, 1),
        **{frozenset({token}): (BLOCK, 50, 50 / 51) for token in path_tokens},
        **{frozenset(pair): (BLOCK, 50, 1) for pair in pairs},
    }


@pytest.mark.parametrize("rows", [[], [("http://a.test/", BLOCK)]])
def test_too_few_rows_produce_no_rules(spark, rows):
    rules_df = mine_rules(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert rules_df.isEmpty()
    assert classify_urls(
        spark.createDataFrame([], "page_id bigint, url string"),
        create_site_rules(spark),
        rules_df,
    ).isEmpty()
