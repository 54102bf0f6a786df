"""Command-line interface for the corpus operators. Each command reads a Parquet table and writes a new directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.llm import (
    encoding,
    exact_copies,
    fuzzy_lines,
    language,
    mixing,
    near_copies,
    quality,
    token_counts,
    token_shards,
    url_filter,
)
from ledgerwind.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = spark or build_session(f"ledgerwind {args.command}")
    source_df = spark.read.parquet(args.source)
    if args.command == "shards":
        token_shards.write_token_shards(
            source_df, args.target, args.tokenizer, args.end_id, args.by_word
        )
    else:
        _run_command(source_df, args).write.parquet(args.target)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ledgerwind.llm",
        description="Jobs that turn documents into training data.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, help_text: str, *path_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("source")
        subparser.add_argument("target", help="a new folder")
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    add_command("profiles", "learn language profiles from documents with a lang")
    add_command("languages", "identify each document's language", "profiles")
    add_command(
        "ledger", "measure each document and note the quality rules that it fails"
    )
    add_command("ablations", "from a ledger, what leaving out each rule would regain")
    add_command("quality", "keep the documents that pass the quality policy")
    add_command("exact-dedup", "keep one document per text")
    near_dedup_parser = add_command(
        "near-dedup", "keep one document per group of near copies"
    )
    near_dedup_parser.add_argument(
        "--words", type=int, default=near_copies.SHINGLE_WORDS
    )
    near_dedup_parser.add_argument(
        "--percent", type=int, default=near_copies.SIMILARITY_PERCENT
    )
    line_dedup_parser = add_command(
        "line-dedup", "remove the lines that nearly repeat an earlier one"
    )
    line_dedup_parser.add_argument(
        "--percent", type=int, default=fuzzy_lines.SIMILARITY_PERCENT
    )
    line_dedup_parser.add_argument(
        "--blocks", type=int, default=fuzzy_lines.NUM_FINGERPRINT_BLOCKS
    )
    add_command("url-rules", "mine rules from a table of url and verdict")
    add_command(
        "urls", "allow or block pages by a site list and mined rules", "sites", "rules"
    )
    mix_parser = add_command("mix", "put documents in training order", "curriculum")
    mix_parser.add_argument(
        "--budget",
        type=float,
        help="in words; by default as many as the documents have",
    )
    mix_parser.add_argument("--seed", type=int, default=0)
    encode_parser = add_command(
        "encode", "turn texts into byte-level BPE ids", "tokenizer"
    )
    encode_parser.add_argument(
        "--steps",
        action="store_true",
        help="number the rows of a stored mix in training order",
    )
    add_command("decode", "turn such ids back into texts", "tokenizer")
    add_command(
        "count", "count tokens, and keep the trees that edits need", "tokenizer"
    )
    add_command(
        "edit", "apply a table of edits to counted documents", "tokenizer", "edits"
    )
    shards_parser = add_command(
        "shards", "write token ids as searchable shards", "tokenizer"
    )
    shards_parser.add_argument("--end-id", type=int, required=True)
    shards_parser.add_argument(
        "--by-word",
        action="store_true",
        help="for a tokenizer that encodes each word by itself",
    )
    return parser


def _run_command(df: DataFrame, args: Namespace) -> DataFrame:
    spark = df.sparkSession
    match args.command:
        case "profiles":
            return language.learn_profiles(df)
        case "languages":
            return language.identify_languages(df, spark.read.parquet(args.profiles))
        case "ledger":
            return quality.evaluate_quality_rules(df)
        case "ablations":
            return quality.compute_rule_ablations(df)
        case "quality":
            return quality.drop_rejected(df)
        case "exact-dedup":
            return exact_copies.drop_exact_duplicates(df)
        case "near-dedup":
            return near_copies.drop_near_duplicates(
                df, shingle_words=args.words, similarity_percent=args.percent
            )
        case "line-dedup":
            return fuzzy_lines.remove_near_duplicate_lines(
                df, args.percent, args.blocks
            )
        case "url-rules":
            return url_filter.mine_rules(df)
        case "urls":
            return url_filter.classify_urls(
                df, spark.read.parquet(args.sites), spark.read.parquet(args.rules)
            )
        case "mix":
            curriculum = mixing.Curriculum.load(spark, args.curriculum)
            return mixing.mix_sources(
                df, curriculum, budget=args.budget, seed=args.seed
            )
        case "encode" if args.steps:
            return encoding.encode_documents(
                mixing.with_training_steps(df), args.tokenizer, carry=["step"]
            )
        case "encode":
            return encoding.encode_documents(df, args.tokenizer)
        case "decode":
            return encoding.decode_documents(df, args.tokenizer)
        case "count":
            return token_counts.count_tokens(df, args.tokenizer)
        case "edit":
            with_edits = token_counts.attach_edits(df, spark.read.parquet(args.edits))
            return token_counts.apply_edits(with_edits, args.tokenizer)
