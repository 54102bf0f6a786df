"""Tests that compare the generic operators with brute-force implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerwind.operators.graph import connected_components, page_rank
from ledgerwind.operators.itemsets import frequent_itemsets
from ledgerwind.operators.joins import (
    asof_join,
    fits_broadcast,
    join_summary,
    prefilter,
    split_by_keys,
    split_duplicate_candidates,
)
from ledgerwind.operators.quantiles import exact_quantiles
from ledgerwind.operators.series import consecutive_pairs, fill_gaps, rolling_sum
from ledgerwind.operators.similarity import similar_sets
from ledgerwind.session import job_defaults
from ledgerwind.workspace import materialize
from tests.rows import make_dataframe, collect_sorted_rows


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_exact_quantiles(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "", None]),
            round(rng.lognormvariate(3, 3) * rng.choice([1, 1, -1])),
        )
        for _ in range(3000)
    ]
    rows += [
        ("one", 7),
        ("nothing", None),
        *[("flat", 0)] * 9,
        *(("one bin", 10**15 + n) for n in range(50)),
    ]
    quantiles = {
        "least": Fraction(0),
        "third": Fraction(1, 3),
        "high": Fraction(99, 100),
        "most": Fraction(1),
    }
    expected = {
        key: [
            sorted(values)[max(math.ceil(q * len(values)), 1) - 1]
            for q in quantiles.values()
        ]
        for key, values in group_pairs(
            row for row in rows if row[1] is not None
        ).items()
    }
    result_df = exact_quantiles(
        make_dataframe(spark, rows, "key string, value bigint"),
        ["key"],
        "value",
        quantiles,
    )
    assert {key: values for key, *values in collect_sorted_rows(result_df)} == expected


@pytest.mark.parametrize("links_per_piece", [4, 20_000])
def test_connected_components_of_chains_hubs_and_isolated_nodes(
    spark, without_broadcasts, links_per_piece
):
    rng = random.Random(2)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)] + [
        ("hub", f"spoke{n}") for n in range(300)
    ]
    edges += [
        (str(rng.randrange(400)), str(rng.randrange(400))) for _ in range(220)
    ] + [("loner", "loner")] * 2
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        expected |= dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])
    components_df = connected_components(
        make_dataframe(spark, edges, "a string, b string"), links_per_piece
    )
    actual = group_pairs(collect_sorted_rows(components_df, "component", "node"))
    assert sorted(actual.values()) == sorted(map(sorted, set(expected.values())))
    assert all(component_id in nodes for component_id, nodes in actual.items())


def test_page_rank_with_hub_split_across_adjacency_lists(spark, without_broadcasts):
    rng = random.Random(3)
    edges = (
        [(0, n) for n in range(40)]
        + [(rng.randrange(60), rng.randrange(60)) for _ in range(50)]
        + [(99, 99)]
    )
    neighbours = group_pairs(
        {pair for a, b in edges if a != b for pair in ((a, b), (b, a))}
    )
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(7):
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(scores[source] / len(neighbours[source]) for source in sources)
            for node, sources in neighbours.items()
        }
    result_df = page_rank(
        make_dataframe(spark, edges, "a int, b int"), iterations=7, neighbours_per_row=3
    )
    assert collect_sorted_rows(result_df) == [
        (node, len(neighbours[node]), pytest.approx(scores[node], rel=1e-12))
        for node in sorted(scores)
    ]


@pytest.mark.parametrize(
    ("threshold", "hubs", "sets_per_block"),
    [
        (Fraction(1, 50), 62, 256),
        (Fraction(1, 50), 3, 4),
        (Fraction(1, 4), 0, 4),
        (Fraction(1, 4), 10, 7),
        (Fraction(1), 62, 2),
    ],
)
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(
    spark, threshold, hubs, sets_per_block
):
    rng = random.Random(4)
    sets = {
        set_id: {
            0,
            *(
                int(rng.paretovariate(0.35)) % 900
                for _ in range(rng.choice([0, 1, 3, 30, 60, 400]))
            ),
        }
        for set_id in range(70)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    members = [(set_id, item) for set_id, items in sets.items() for item in items]
    df = make_dataframe(
        spark, [*members, *members[:50], (1, None), (None, 0)], "set_id int, item int"
    )
    assert (
        collect_sorted_rows(similar_sets(df, threshold, hubs, sets_per_block))
        == expected
        != []
    )


def test_frequent_itemsets(spark):
    rng = random.Random(5)
    baskets = (
        [
            rng.sample("abcdefghijkl", rng.randrange(8)) + [f"rare{n}"]
            for n in range(150)
        ]
        + [list("ba")] * 50
        + [[]]
    )
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, 9)
        for subset in itertools.combinations(sorted(basket), size)
    )
    result_df = frequent_itemsets(
        make_dataframe(spark, [(basket,) for basket in baskets], "items array<string>"),
        "items",
        4,
    )
    assert collect_sorted_rows(result_df) == sorted(
        (list(subset), n) for subset, n in counts.items() if n >= 4
    )


def test_asof_join(spark):
    rng = random.Random(6)
    left_rows, right_rows = (
        [(rng.choice("aab"), rng.randrange(30), n) for n in range(size)]
        for size in (60, 25)
    )
    left_rows += [("unknown", 5, 60), ("a", None, 61)]
    schema = "key string, time int, id int"
    result_df = asof_join(
        make_dataframe(spark, left_rows, schema),
        make_dataframe(spark, [*right_rows, ("a", None, 99)], schema),
        ["key"],
        "time",
        "id",
        "match",
    )
    assert collect_sorted_rows(result_df, "id", "match.time", "match.id") == [
        (
            n,
            *max(
                (
                    (t, m)
                    for k, t, m in right_rows
                    if k == key and time is not None and t <= time
                ),
                default=(None, None),
            ),
        )
        for key, time, n in left_rows
    ]


def test_join_summary_matches_null_keys(spark, without_broadcasts):
    df = make_dataframe(spark, [(None, 1), ("", 2), ("x", 3)], "key string, n int")
    summary_df = make_dataframe(
        spark, [(None, "null"), ("", "empty")], "key string, label string"
    )
    assert collect_sorted_rows(join_summary(df, summary_df, ["key"], "left")) == [
        (None, 1, "null"),
        ("", 2, "empty"),
        ("x", 3, None),
    ]


def test_join_summary_allows_aqe_skew_join(spark, without_broadcasts, capsys):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with job_defaults(
        spark, {f"spark.sql.adaptive.{setting}": "64k" for setting in size_settings}
    ):
        joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 90_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_summary_distributes_duplicate_rows(spark, without_broadcasts, how):
    df = spark.range(90_000, numPartitions=32).selectExpr(
        "IF(id % 3 > 0, NULL, id) AS key"
    )
    with job_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_summary(df, df.groupBy("key").count(), ["key"], how, salt=True)
        rows_per_task = [
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(rows_per_task) == 90_000 and max(rows_per_task) < 25_000


@pytest.mark.parametrize(
    ("limit", "expected"),
    [("16", [(None, 1), ("x", 3)]), ("15", [(None, 1), ("", 2), ("x", 3)])],
)
def test_prefilter_broadcasts_only_within_threshold(spark, limit, expected):
    df = make_dataframe(spark, [(None, 1), ("", 2), ("x", 3)], "key string, n int")
    with job_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert (
            collect_sorted_rows(
                prefilter(
                    df,
                    make_dataframe(spark, [(None,), ("x",), ("x",)], "key string"),
                    ["key"],
                )
            )
            == expected
        )


def test_split_by_keys_prunes_most_rows_when_keys_exceed_broadcast_threshold(spark):
    df = spark.range(100_000)
    with job_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "8000"}):
        keys_df = df.filter("id % 20 = 0")
        assert not fits_broadcast(keys_df)
        candidate_ids, unmatched_ids = (
            {row.id for row in split_df.collect()}
            for split_df in split_by_keys(df, keys_df, ["id"])
        )
    assert (
        candidate_ids >= set(range(0, 100_000, 20))
        and unmatched_ids == set(range(100_000)) - candidate_ids
    )
    assert len(unmatched_ids) > 85_000


def test_fits_broadcast_uses_uncompressed_row_size(spark):
    df = materialize(
        spark.range(2000).selectExpr("id", "struct(repeat('x', 10000)) AS note"),
        "notes",
    )
    assert fits_broadcast(df.select("id"))
    assert not fits_broadcast(df)


@pytest.mark.parametrize(("limit", "set_apart"), [("10m", [("", 2)]), ("8", [])])
def test_split_keeps_rows_with_duplicate_keys_together(spark, limit, set_apart):
    rows = [(None, 0), (None, 1), ("", 2), ("x", 3), ("x", 3)]
    with job_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        candidates_df, unique_df = split_duplicate_candidates(
            make_dataframe(spark, rows, "key string, n int"), ["key"]
        )
    assert (collect_sorted_rows(candidates_df), collect_sorted_rows(unique_df)) == (
        [row for row in rows if row not in set_apart],
        set_apart,
    )


def test_consecutive_pairs_span_populated_and_empty_time_buckets(spark):
    rng = random.Random(7)
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.choice([rng.randrange(20), rng.randrange(500)]),
            n,
        )
        for n in range(120)
    ]
    ordered_ids_by_key = group_pairs(
        (key, n) for key, _, n in sorted(rows, key=lambda row: row[1:])
    )
    df = make_dataframe(spark, rows, "key string, time int, id int")
    result_df = consecutive_pairs(
        df,
        ["key"],
        [F.floor(F.col("time") / size) for size in (50, 5)],
        F.struct("time", "id"),
    )
    expected = [
        pair for ids in ordered_ids_by_key.values() for pair in itertools.pairwise(ids)
    ]
    assert collect_sorted_rows(result_df, "previous.id", "row.id") == sorted(expected)


def test_rolling_sum_uses_range_based_window(spark):
    daily_df = make_dataframe(
        spark,
        [("a", 0, 1), ("a", 364, 10), ("a", 365, 100), ("b", 365, 5)],
        "key string, day int, n int",
    )
    result_df = daily_df.select("key", "day", rolling_sum("n", ["key"], "day", 365))
    assert collect_sorted_rows(result_df) == [
        ("a", 0, 1),
        ("a", 364, 11),
        ("a", 365, 110),
        ("b", 365, 5),
    ]


def test_only_short_gaps_are_filled(spark):
    series_df = make_dataframe(
        spark,
        [("a", 0, 0.0), ("a", 3, 6.0), ("a", 7, 1.0)],
        "key string, step bigint, value double",
    )
    assert collect_sorted_rows(
        fill_gaps(series_df, ["key"], "step", "value", longest_gap=2),
        "step",
        "value",
        "filled",
    ) == [
        (0, 0.0, False),
        (1, 2.0, True),
        (2, 4.0, True),
        (3, 6.0, False),
        (7, 1.0, False),
    ]
