"""Record linkage: match payments without a physician id to the most likely known physician.

Blocking avoids an all-pairs comparison. Each person record generates several blocking keys, which
are field combinations chosen so that some survive an abbreviated name, a typo or an address change.
The match is the highest-scoring known record variant that shares any blocking key with the record.

Oversized blocks are first split into sub-blocks on additional fields. A candidate that shares no
sub-block with a record matches it on none of those fields, which gives an upper bound on its score.
The record is scored against the full block, using a salted join, only if that bound could tie or
beat its best score.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.text import empty_to_null, all_non_empty
from ledgerwind.operators.joins import salted_join, join_summary, prefilter
from ledgerwind.operators.reshape import union_labelled, with_column_no_pushdown
from ledgerwind.payments import PUBLICATION, select_fields
from ledgerwind.sources.datasets import read_layouts
from ledgerwind.workspace import materialize, scratch_folder

LICENSE_STATE = "physician_license_state_code1"

# Weight of each field in the match score. The weights sum to 1.
FIELD_WEIGHTS = {
    "last_name": 0.30,
    "first_name": 0.20,
    "middle_name": 0.03,
    "street": 0.20,
    "zip_code": 0.05,
    "city": 0.05,
    "state": 0.03,
    "specialty": 0.10,
    LICENSE_STATE: 0.04,
}
MIN_SCORE = 0.55
# Blocks with more record variants than this are sub-blocked. This affects performance, not results.
MAX_BLOCK_SIZE = 64

_BLOCKING_KEYS = (
    ("first_name", "last_name", "street", "specialty"),
    ("first_name", "last_name", "city"),
    ("first_name", "last_name", "specialty"),
    ("first_name", "last_name"),
    ("initial", "last_name", "street"),
    ("initial", "last_name", "city"),
    ("initial", "last_name", "specialty", LICENSE_STATE),
    ("last_name", "street"),
    ("last_name", "city", "specialty"),
    ("first_name", "street"),
    ("first_name", "city", "specialty"),
    ("initial", "street", "city"),
)
_FREE_TEXT_FIELDS = ("last_name", "first_name", "street")
_SUB_BLOCKING_FIELDS = (
    "street",
    "zip_code",
    "middle_name",
    LICENSE_STATE,
    "city",
    "state",
    "specialty",
)
_SCORE_DECIMALS = 6


def link_payments(
    layouts: Mapping[str, DataFrame],
    min_score: float = MIN_SCORE,
    crowd: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return each payment version that has a physician name but no id, with its best-matching `physician_id`.

    `score` ranges from 0 to 1, and the id is null if no physician reaches `min_score`. `n_alike` is
    the number of physicians tied at that score; on a tie, the most frequently paid one is a best guess.
    `crowd` is the block size above which sub-blocking applies.
    """
    published = F.col(PUBLICATION).alias("published")
    input_cols = ["record_id", published, "physician_id", *FIELD_WEIGHTS]
    all_payments = union_labelled(
        {
            name: select_fields(payments, *input_cols)
            for name, payments in layouts.items()
        },
        "layout",
    )

    is_unidentified = empty_to_null("physician_id").isNull() & (
        all_non_empty("first_name") | all_non_empty("last_name")
    )
    output_cols = ["layout", "record_id", "published", "first_name", "last_name"]
    unidentified = materialize(
        all_payments.filter(is_unidentified)
        .select(*output_cols, _normalize_person())
        .distinct(),
        "unidentified",
    )
    variants = (
        all_payments.filter(all_non_empty("physician_id"))
        .groupBy("physician_id", *FIELD_WEIGHTS)
        .count()
    )
    known = variants.select("physician_id", "count", _normalize_person())

    with scratch_folder(all_payments.sparkSession, "linking") as scratch_dir:
        scores = _score_candidates(
            unidentified.select("person").distinct(), known, crowd, scratch_dir
        )
        matches = _select_best_matches(scores.filter(F.col("score") >= min_score))
        return join_summary(unidentified, matches, ["person"], "left").drop("person")


def _score_candidates(
    people: DataFrame, known: DataFrame, crowd: int, scratch_dir: str
) -> DataFrame:
    """Score each `person` against every known variant that shares a blocking key and could be its best match."""
    queries = materialize(_with_blocking_keys(people), "asked", scratch_dir)
    candidates = materialize(
        prefilter(_with_blocking_keys(known), queries, ["key"]), "held", scratch_dir
    )
    oversized_blocks = materialize(
        _find_oversized_blocks(candidates, ["key"], crowd), "crowded", scratch_dir
    )
    scores = _score_pairs(
        queries.join(oversized_blocks, "key", "anti").join(_as_known(candidates), "key")
    )
    if oversized_blocks.isEmpty():
        return scores

    queries = queries.join(oversized_blocks, "key")
    candidates = candidates.join(oversized_blocks, "key")
    sub_block_keys = ["key", "field", "value"]
    candidate_sub_blocks = _explode_sub_blocks(candidates).drop("loss")
    query_sub_blocks = _explode_sub_blocks(queries).join(
        _find_oversized_blocks(candidate_sub_blocks, sub_block_keys, crowd),
        sub_block_keys,
        "anti",
    )
    query_sub_blocks = materialize(query_sub_blocks, "parts", scratch_dir)
    scores = materialize(
        scores.union(
            _score_pairs(
                query_sub_blocks.join(_as_known(candidate_sub_blocks), sub_block_keys)
            )
        ),
        "scores",
        scratch_dir,
    )

    penalties = query_sub_blocks.groupBy("person", "key").agg(
        F.sum("loss").alias("loss")
    )
    best_scores = scores.groupBy("person").agg(F.max("score").alias("best"))
    upper_bound = F.round(
        _match_score(F.col("person"), F.col("person")) - F.zeroifnull("loss"),
        _SCORE_DECIMALS,
    )
    with_bounds = queries.join(penalties, ["person", "key"], "left").join(
        best_scores, "person", "left"
    )
    unresolved = with_bounds.filter(F.zeroifnull("best") <= upper_bound).select(
        "person", "key"
    )
    return scores.union(
        _score_pairs(
            salted_join(
                _as_known(candidates), unresolved, ["key"], F.col("physician_id")
            )
        )
    )


def _find_oversized_blocks(
    candidates: DataFrame, keys: list[str], crowd: int
) -> DataFrame:
    return (
        candidates.groupBy(*keys)
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > crowd)
        .drop("n")
    )


def _explode_sub_blocks(df: DataFrame) -> DataFrame:
    """Emit one row per sub-blocking `field` with a non-null `value`. `loss` is the minimum penalty for not matching it."""
    sub_blocks = (
        F.struct(
            F.lit(name).alias("field"),
            F.col("person")[name].alias("value"),
            F.lit(0.0 if name in _FREE_TEXT_FIELDS else FIELD_WEIGHTS[name] / 2).alias(
                "loss"
            ),
        )
        for name in _SUB_BLOCKING_FIELDS
    )
    return df.select("*", F.inline(F.array(*sub_blocks))).filter("value IS NOT NULL")


def _as_known(candidates: DataFrame) -> DataFrame:
    return candidates.withColumnRenamed("person", "known")


def _score_pairs(pairs: DataFrame) -> DataFrame:
    score = F.round(_match_score(F.col("person"), F.col("known")), _SCORE_DECIMALS)
    distinct_pairs = pairs.select("person", "known", "physician_id", "count").distinct()
    return with_column_no_pushdown(distinct_pairs, "score", score).drop("known")


def _select_best_matches(scores: DataFrame) -> DataFrame:
    matches_by_score = scores.groupBy("person", "score").agg(
        F.max(F.struct("count", "physician_id"))["physician_id"].alias("physician_id"),
        F.count_distinct("physician_id").alias("n_alike"),
    )
    best_matches = matches_by_score.groupBy("person").agg(
        F.max(F.struct("score", "physician_id", "n_alike")).alias("best")
    )
    return best_matches.select(
        "person", "best.physician_id", "best.score", "best.n_alike"
    )


def _normalize_person() -> Column:
    """Build a struct of the comparison fields, reduced to lowercase alphanumerics. Empty values become null."""
    values = {name: F.col(name) for name in FIELD_WEIGHTS} | {
        "zip_code": F.substring_index("zip_code", "-", 1)
    }
    normalized = (
        empty_to_null(F.regexp_replace(F.lower(value), r"[^\p{L}\p{N}]", "")).alias(
            name
        )
        for name, value in values.items()
    )
    return F.struct(*normalized).alias("person")


def _with_blocking_keys(people: DataFrame) -> DataFrame:
    """Emit one row per blocking `key` of each `person`, skipping keys with a null field.

    In addition to the fixed keys, one is generated for the last name and for each single-character
    deletion from it, so two spellings that differ by one typo always share a key.
    """
    field_exprs = {name: f"person.{name}" for name in FIELD_WEIGHTS} | {
        "initial": "left(person.first_name, 1)"
    }
    fixed_keys = ", ".join(
        " || '|' || ".join(field_exprs[name] for name in key) for key in _BLOCKING_KEYS
    )
    deletion_key = (
        "person.first_name || '~' || overlay(person.last_name, '', variant, 1)"
    )
    return (
        people.selectExpr(
            "*",
            f"explode(sequence({1 - len(_BLOCKING_KEYS)}, nvl(length(person.last_name), 0) + 1)) AS variant",
        )
        .selectExpr(
            *people.columns,
            f"IF(variant > 0, {deletion_key}, variant || '|' || elt(1 - variant, {fixed_keys})) AS key",
        )
        .filter("key IS NOT NULL")
    )


def _match_score(left: Column, right: Column) -> Column:
    """Compute the weighted field similarity of two person records. A field that is null on either side scores 0.5."""
    return sum(
        F.coalesce(_field_similarity(name, left[name], right[name]), F.lit(0.5))
        * weight
        for name, weight in FIELD_WEIGHTS.items()
    )


def _field_similarity(name: str, left: Column, right: Column) -> Column:
    if name not in _FREE_TEXT_FIELDS:
        return (left == right).cast("double")
    # Similarity drops to 0 once the edit distance reaches half the length of the longer string.
    raw_similarity = 1 - 2 * F.levenshtein(left, right) / F.greatest(
        F.length(left), F.length(right)
    )
    similarity = F.when(raw_similarity < 0, 0.0).otherwise(raw_similarity)
    if name == "first_name":
        is_prefix_match = (left != right) & (
            left.startswith(right) | right.startswith(left)
        )
        return F.when(is_prefix_match, 0.8).otherwise(similarity)
    return similarity


def link_unidentified_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each general payment without a physician id to the most likely known physician."""
    return link_payments(read_layouts(spark, data_dir, "general"))
