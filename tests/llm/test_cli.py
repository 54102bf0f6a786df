import json

from ledgerwind.llm.cli import main
from ledgerwind.llm.corpus import tokenizer_path
from ledgerwind.llm.encoding import BYTE_BPE
from ledgerwind.llm.token_shards import TokenShards
from tests.llm.corpora import collect_multiset, generate_text


def test_commands_can_be_chained(spark, documents, tmp_path):
    def run_command(command, source, *options):
        main(
            [
                command,
                str(tmp_path / source),
                str(tmp_path / command),
                *map(str, options),
            ],
            spark,
        )
        return spark.read.parquet(str(tmp_path / command))

    text = generate_text(1, 30)
    tokenizer_args = ("--tokenizer", tokenizer_path(BYTE_BPE))
    rows = [(1, text, "en", "web"), (2, text, "en", "web"), (3, "short", "en", "web")]
    documents(
        rows, "doc_id bigint, text string, lang string, source string"
    ).write.parquet(str(tmp_path / "raw"))
    (tmp_path / "mix.json").write_text(json.dumps({"weights": {"web": [1, 1]}}))

    run_command("quality", "raw")
    run_command("exact-dedup", "quality")
    run_command(
        "mix", "exact-dedup", "--curriculum", tmp_path / "mix.json", "--budget", 60
    )
    n_tokens = run_command("encode", "mix", *tokenizer_args).first().n_tokens
    main(
        [
            "encode",
            str(tmp_path / "mix"),
            str(tmp_path / "steps"),
            *tokenizer_args,
            "--steps",
        ],
        spark,
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "steps")), "step", "n_tokens"
    ) == {(0, n_tokens): 1, (1, n_tokens): 1}
    assert collect_multiset(run_command("decode", "encode", *tokenizer_args)) == {
        (2, text): 2
    }
    assert collect_multiset(
        run_command("count", "mix", *tokenizer_args), "n_tokens"
    ) == {(n_tokens,): 2}

    run_command("shards", "mix", *tokenizer_args, "--end-id", 50256)
    assert TokenShards(spark, str(tmp_path / "shards")).n_tokens == 2 * (n_tokens + 1)
    run_command("profiles", "raw")
    assert collect_multiset(
        run_command("languages", "raw", "--profiles", tmp_path / "profiles"),
        "lang_pred",
    ) == {("en",): 3}
