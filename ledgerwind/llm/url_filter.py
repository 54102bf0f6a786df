"""Allow or block pages based on their URLs.

Host and path rules take precedence. URLs that match none of them are classified by association rules:
FP-growth mines labelled URLs for the token itemsets associated with each verdict, and keeps the rules that
meet the support and confidence thresholds and are not made redundant by a shorter rule. FP-growth enumerates
every frequent subset of a URL, so URLs that are too long for that are mined level-wise, one token at a time.

Both kinds of rule are looked up in an inverted index, keyed by host or by the rule's rarest token, so each
URL is compared with only a few candidate rules. An index is broadcast only after its size has been measured.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.llm.lanes import salted_join, salt_bitmask
from ledgerwind.operators.joins import join_summary
from ledgerwind.sources.datasets import table_path
from ledgerwind.workspace import materialize, scratch_folder

ALLOW, BLOCK = "allow", "block"
# Each rule is a host, which also matches its subdomains, followed by a path prefix.
SITE_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.95
MIN_SUPPORT_COUNT = 5
# FP-growth handles URLs with up to this many frequent tokens. This only splits the work and never changes the rules.
BASKET_SIZE = 10

_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> dict[str, Column]:
    """Parse a URL into `host` (ASCII-lowercased), `path` and `query`. All are empty if the URL has no `://`."""
    host, path, query = (
        F.coalesce(
            F.regexp_extract(url, r"://([^/?#]*)([^?#]*)([^#]*)", group), F.lit("")
        )
        for group in (1, 2, 3)
    )
    return {
        "host": F.translate(host, _UPPERCASE_LETTERS, _UPPERCASE_LETTERS.lower()),
        "path": path,
        "query": query,
    }


def url_tokens(url: Column) -> Column:
    """Tokenize a URL into distinct lowercase runs of letters, prefixed with their URL part, like `path:login`."""

    def tokenize_part(name: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(
        F.concat(*(tokenize_part(name, part) for name, part in url_parts(url).items()))
    )


def create_site_rules(
    spark: SparkSession, rules: Sequence[tuple[str, str]] = SITE_RULES
) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, rule string")


def match_site_rules(urls: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return `url`, `rule` and `verdict` for each distinct matching URL. The longest rule wins; ties go to block."""
    host, path = (
        F.regexp_extract("rule", "(?s)([^/]*)(.*)", group) for group in (1, 2)
    )
    index = site_rules.dropna().select(
        F.lower(host).alias("domain"), path.alias("prefix"), "rule", "verdict"
    )
    parsed_urls = urls.select("url").withColumns(url_parts(F.col("url")))
    max_depth = index.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    depth = F.explode(
        F.sequence(F.lit(1), F.least(_count_host_labels("host"), F.lit(max_depth)))
    )
    domains = parsed_urls.withColumn("depth", depth).selectExpr(
        "url", "path", "substring_index(host, '.', -depth) AS domain"
    )
    matches = join_summary(domains, index, ["domain"]).filter(
        F.startswith("path", "prefix")
    )
    best_rule = F.max(
        F.struct(F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict")
    )
    return (
        matches.groupBy("url")
        .agg(best_rule.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    basket_size: int = BASKET_SIZE,
) -> DataFrame:
    """Mine association rules from rows with a `url` and its `verdict`.

    Returns `tokens` (rarest first), `verdict`, `support` and `confidence`. A rule's `support` is the number of
    rows with its tokens and verdict. It must reach both the `min_support` fraction of all rows and
    `MIN_SUPPORT_COUNT`. Its `confidence` is its support divided by the number of rows with its tokens, and must
    exceed that of every rule with a proper subset of them. All such rules are found, regardless of URL length,
    and are counted over all rows.

    Rows with a null URL or verdict are ignored, and duplicate rows each count. Empty input yields no rules.
    """
    with scratch_folder(labelled_urls.sparkSession, "url-rules") as folder:
        valid_rows = labelled_urls.select("url", "verdict").dropna()
        examples = valid_rows.select(
            F.monotonically_increasing_id().alias("row"), "verdict", _tokens()
        )
        examples = materialize(examples, "examples", folder)
        n_examples = max(examples.count(), 1)
        min_count = max(min_support * n_examples, MIN_SUPPORT_COUNT)

        items = examples.select(
            "row", "verdict", F.explode("url_tokens").alias("token")
        )
        pair_counts = materialize(
            items.groupBy("token", "verdict").agg(F.count("*").alias("n")),
            "pairs",
            folder,
        )
        token_counts = pair_counts.groupBy("token").agg(F.sum("n").alias("n_all"))
        frequent_items = pair_counts.filter(F.col("n") >= min_count).join(
            token_counts, "token"
        )
        baskets = (
            join_summary(items, frequent_items, ["token", "verdict"])
            .groupBy("row", "verdict")
            .agg(_collect_tokens_rarest_first())
        )
        baskets = materialize(baskets.drop("row"), "baskets", folder)
        is_short = F.size("tokens") <= basket_size
        n_short, n_long = baskets.agg(
            F.count_if(is_short), F.count_if(~is_short)
        ).first()

        example_counts = examples.groupBy(
            F.col("verdict").alias("label"), "url_tokens"
        ).count()
        fp_min_support = min((min_count - 0.5) / max(n_short, 1), 1.0)
        rules = _count_support(
            _mine_frequent_itemsets(
                baskets.filter(is_short), frequent_items, fp_min_support
            ),
            example_counts,
        )
        if n_long:
            rules_by_length = _generate_rules_by_length(
                baskets.filter(~is_short),
                materialize(example_counts, "alike", folder),
                min_count,
                folder,
            )
            rules = reduce(DataFrame.unionByName, rules_by_length, rules).distinct()
        rules = rules.selectExpr(
            "tokens", "verdict", "support", "support / n_rows AS confidence"
        )
        strong_rules = rules.filter(
            (F.col("support") >= min_count) & (F.col("confidence") >= min_confidence)
        )
        return materialize(
            _prune_redundant_rules(materialize(strong_rules, "strong", folder)),
            "url-rules",
        )


def classify_urls(
    pages: DataFrame,
    site_rules: DataFrame,
    mined_rules: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matching site `rule`, the `verdict` and the `evidence` for each row.

    If no site rule matches, the highest-confidence match in `mined_rules` applies and its tokens are the evidence;
    ties go to higher support, then to block. If neither matches, the verdict is `default`, as it is for a URL
    that is null or has no `://`. URLs can be of any length. Rows are classified by URL alone, so null and
    duplicate ids pass through. Empty input returns an empty DataFrame.
    """
    page_urls = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    urls = materialize(
        page_urls.groupBy("url").agg(F.bit_or(salt_bitmask("page_id")).alias("lanes")),
        "urls",
    )
    best_rule = F.max(
        F.struct(
            "confidence", "support", F.col("verdict") == BLOCK, "tokens", "verdict"
        )
    )
    mined_matches = (
        _match_rules(urls.select("url", _tokens()), mined_rules)
        .groupBy("url")
        .agg(best_rule.alias("mined"))
    )
    verdicts = urls.join(match_site_rules(urls, site_rules), "url", "left").join(
        mined_matches, "url", "left"
    )
    parts = url_parts(F.col("url"))
    return salted_join(page_urls, verdicts, ["url"], ["page_id"]).select(
        "page_id",
        parts["host"].alias("host"),
        parts["path"].alias("path"),
        "rule",
        F.coalesce("verdict", "mined.verdict", F.lit(default)).alias("verdict"),
        F.when(F.isnull("rule"), F.array_join("mined.tokens", " ")).alias("evidence"),
    )


def _count_host_labels(host: str) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _tokens() -> Column:
    return url_tokens(F.col("url")).alias("url_tokens")


def _collect_tokens_rarest_first() -> Column:
    return F.sort_array(F.collect_list(F.struct("n_all", "token")))["token"].alias(
        "tokens"
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, frequent_items: DataFrame, min_support: float
) -> DataFrame:
    """Run FP-growth to find sets of `tokens` that co-occur with a `verdict` in at least `min_support` of the baskets."""
    transactions = baskets.select(
        F.array_append("tokens", F.concat(F.lit("="), "verdict")).alias("items")
    )
    itemsets = FPGrowth(minSupport=min_support).fit(transactions).freqItemsets
    verdict = F.substring(
        F.get(F.filter("items", lambda item: item.startswith("=")), 0), 2, 1 << 30
    )
    tokens = itemsets.select(
        "items", verdict.alias("verdict"), F.explode("items").alias("token")
    )
    return (
        tokens.join(frequent_items, ["token", "verdict"])
        .groupBy("items", "verdict")
        .agg(_collect_tokens_rarest_first())
        .drop("items")
    )


def _generate_rules_by_length(
    baskets: DataFrame, example_counts: DataFrame, min_count: float, folder: str
) -> Iterator[DataFrame]:
    """Yield the rules in `baskets` level by level (one token, then two, and so on), with counts from `_count_support`.

    A rule is extended only with a more frequent token that reduces its matching rows, and only while it still
    has counterexamples. Any other extension would have no higher confidence than a shorter rule.
    """
    distinct_baskets = materialize(
        baskets.selectExpr("verdict AS label", "tokens AS url_tokens").distinct(),
        "long",
        folder,
    )
    items = distinct_baskets.selectExpr(
        "label AS verdict", "explode(url_tokens) AS token"
    )
    candidates = items.selectExpr(
        "verdict", "array(token) AS tokens", "bigint(NULL) AS n_before"
    )
    more_frequent_tokens = "slice(url_tokens, int(array_position(url_tokens, element_at(tokens, -1))) + 1, size(url_tokens))"
    should_keep = (F.col("support") >= min_count) & ~F.col("n_rows").eqNullSafe(
        F.col("n_before")
    )
    while True:
        rules = materialize(
            _count_support(candidates.distinct(), example_counts)
            .filter(should_keep)
            .drop("n_before"),
            "grown",
            folder,
        )
        yield rules
        extendable_rules = rules.filter("support < n_rows")
        if extendable_rules.isEmpty():
            return
        extensions = (
            _match_rules(distinct_baskets, extendable_rules)
            .filter("label = verdict")
            .withColumn("token", F.explode(F.expr(more_frequent_tokens)))
        )
        candidates = extensions.selectExpr(
            "verdict", "array_append(tokens, token) AS tokens", "n_rows AS n_before"
        )


def _count_support(candidates: DataFrame, example_counts: DataFrame) -> DataFrame:
    """Count the rows containing each candidate's tokens (`n_rows`) and those also labelled with its verdict (`support`)."""
    aggregates = F.expr("sum(IF(label = verdict, count, 0)) AS support"), F.sum(
        "count"
    ).alias("n_rows")
    return (
        _match_rules(example_counts, candidates)
        .groupBy(*candidates.columns)
        .agg(*aggregates)
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose `tokens` are a subset of its `url_tokens`."""
    index = rules.withColumn("token", F.get("tokens", 0))
    candidates = join_summary(
        df.withColumn("token", F.explode("url_tokens")), index, ["token"]
    )
    return candidates.filter(
        F.forall("tokens", lambda token: F.array_contains("url_tokens", token))
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    longer_rules = rules.select(
        F.struct("*").alias("longer"), F.col("tokens").alias("url_tokens")
    )
    redundant = _match_rules(longer_rules, rules).filter(
        "size(tokens) < size(longer.tokens) AND verdict = longer.verdict AND confidence >= longer.confidence"
    )
    return rules.join(redundant.select("longer.*"), ["tokens", "verdict"], "anti")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page using the site rules, falling back to rules mined from the URLs that they label."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    site_rules = create_site_rules(spark)
    return classify_urls(
        pages, site_rules, mine_rules(match_site_rules(pages, site_rules))
    )
