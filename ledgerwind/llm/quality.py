"""Document quality rules, with failures recorded as a bitmask.

Scanning the text is the expensive step, so it happens once: `evaluate_quality_rules` computes each
document's metrics and sets one bit per failed rule. Once the results are stored, any policy version or
rule ablation can be evaluated with bitmasks over one integer column. Everything runs in the JVM.

The rules follow Rae et al., "Scaling Language Models" (2021), excluding those that are specific to
English.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.llm.corpus import WORD_PATTERN, read_documents, text_or_empty
from ledgerwind.workspace import materialize

WINDOW_WORDS = 5

# Failure condition for each rule. A rule's position determines its bit in stored results, so append new rules.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "mostly_capitals": "100 * n_capitals > 60 * n_letters",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "many_exclamations": "100 * n_exclamations > 25 * n_words",
}


def rule_mask(*names: str) -> int:
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any `fatal` rule, or more than `tolerated` of the `doubtful` ones."""

    version: int
    fatal: int
    doubtful: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        n_soft_failures = F.bit_count(failures.bitwiseAND(self.doubtful))
        return (failures.bitwiseAND(self.fatal) == 0) & (
            n_soft_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy(
    version=1, fatal=rule_mask("few_words", "repeated_passages")
)
CURRENT_POLICY = QualityPolicy(
    version=2,
    fatal=BASE_POLICY.fatal
    | rule_mask("many_symbols", "few_letters", "mostly_capitals"),
    doubtful=rule_mask("repeated_lines", "odd_word_length", "many_exclamations"),
    tolerated=1,
)


def evaluate_quality_rules(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, metrics over its full text, and `failures` bitmask.

    - `n_words` and `word_chars`: the number of words and of code points in them.
    - `n_symbols`, `n_letters`, `n_capitals`, `n_exclamations`: character counts by type.
    - `n_lines` and `n_dup_lines`: lines containing a word, and how many of those duplicate an earlier line.
    - `n_repeat_words`: words covered by any 5-gram that occurs more than once in the text.

    A null or empty text has all metrics at 0 and fails only `few_words`. Rows are evaluated independently,
    so null and duplicate ids pass through, and empty input produces empty output. A long text costs at most
    a sort of its words. No shuffle is required.
    """
    return _ledger(docs, F.col("doc_id"))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add each document's `kept` flag and the `policy_version` that produced it."""
    return rule_results.withColumns(
        {
            "kept": policy.keeps(F.col("failures")),
            "policy_version": F.lit(policy.version),
        }
    )


def drop_rejected(docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that satisfy `policy`, with all columns, in one pass without a shuffle."""
    return (
        _ledger(docs, F.struct("*").alias("row"))
        .filter(policy.keeps(F.col("failures")))
        .select("row.*")
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """For each rule with at least one failure, compute the effect of removing it from the policy.

    `n_failed` counts documents that fail the rule; `n_regained` and `words_regained` count documents and words rejected
    solely because of it. `always_with` and `ever_with` are masks of the rules that all or any failing documents fail.
    """
    failures = F.col("failures")
    patterns = rule_results.groupBy(failures).agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = F.array(
        *(
            F.struct(F.lit(name).alias("rule"), F.lit(rule_mask(name)).alias("bit"))
            for name in RULES
        )
    )
    failed = patterns.select("*", F.inline(rules)).filter(
        failures.bitwiseAND(F.col("bit")) != 0
    )
    is_regained = ~policy.keeps(failures) & policy.keeps(
        failures.bitwiseXOR(F.col("bit"))
    )
    return failed.groupBy("rule").agg(
        F.sum("n_docs").alias("n_failed"),
        F.sum(F.when(is_regained, F.col("n_docs")).otherwise(0)).alias("n_regained"),
        F.sum(F.when(is_regained, F.col("n_words")).otherwise(0)).alias(
            "words_regained"
        ),
        F.bit_and(failures).alias("always_with"),
        F.bit_or(failures).alias("ever_with"),
    )


def _ledger(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    words = F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = _bind_once(
        words,
        lambda words: _bind_once(
            lines, lambda lines: _compute_text_metrics(words, lines)
        ),
    )
    # The generator blocks predicate pushdown, so downstream filters cannot make Spark recompute the metrics.
    with_metrics = docs.select(passthrough_col, F.inline(F.array(metrics)))
    failure_bits = [
        F.when(F.expr(condition), rule_mask(name)).otherwise(0)
        for name, condition in RULES.items()
    ]
    return with_metrics.withColumn(
        "failures", sum(failure_bits, F.lit(0).cast("bigint"))
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it for each element of an array."""
    return F.transform(F.array(value), func)[0]


def _compute_text_metrics(words: Column, lines: Column) -> Column:
    def build_metrics(characters: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return F.regexp_count(characters, F.lit(pattern))

        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(characters),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": F.length(characters) - count_matches(r"[^\p{L}\p{M}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_exclamations": F.octet_length(characters)
            - F.octet_length(F.replace(characters, F.lit("!"))),
        }
        return F.struct(
            *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
        )

    return _bind_once(F.concat_ws("", words), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Most texts have no duplicate hashes and skip building and sorting the strings."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def build_window_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    n_hashes = F.size(
        F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(*get_window(start)))
        )
    )
    repeated_starts = _bind_once(
        F.sort_array(F.transform(starts, build_window_struct)),
        _find_duplicate_window_starts,
    )
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(n_hashes > F.size(words) - WINDOW_WORDS, 0)
        .otherwise(_bind_once(repeated_starts, _count_covered_words))
    )


def _find_duplicate_window_starts(windows: Column) -> Column:
    """Return the start offsets of duplicate windows in ascending order. `windows` must be sorted."""

    def is_repeated(window: Column, index: Column) -> Column:
        return window["words"].isin(
            F.get(windows, index - 1)["words"], F.get(windows, index + 1)["words"]
        )

    return F.sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
        ),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics with the base and current policy verdicts, from materialized rule results."""
    rule_results = materialize(
        evaluate_quality_rules(read_documents(spark, data_dir)), "ledger"
    )
    return apply_policy(rule_results).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        *("kept", "failures", "policy_version"),
    )
