"""Test the CLI commands end to end, feeding each command's output into the next.

The texts, password, email address and key are synthetic test data.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import documents, generate_text, split
from tests.support import create_df, rows_of
from tickflow.llm.commands import PSEUDONYM_KEY_ENV_VAR, main
from tickflow.llm.corpus import SCHEMAS
from tickflow.llm.plans import TOKENIZER_FILE

PASSWORD = "q7Zp2LxV9w"
ADDRESS = "ada@example.org"
ITEM = generate_text(900, 25)
PASSAGE = generate_text(901, 40)
CLEAN = range(40)
TOXIC = range(40, 50)
COPY = 50
LEAK = 51
SHORT = 52


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    suffixes = {
        0: f"password={PASSWORD}",
        1: ADDRESS,
        2: f"one {PASSAGE}",
        3: f"two {PASSAGE}",
    }
    texts = [
        f"{generate_text(doc_id, 80)} {suffixes.get(doc_id, '')}" for doc_id in CLEAN
    ]
    texts += [f"{generate_text(doc_id, 80)} grubnik" for doc_id in TOXIC]
    texts += [texts[9].upper(), f"{generate_text(LEAK, 60)} {ITEM}", "too short"]
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in (*CLEAN, *TOXIC)]
    findings_schema = (
        "value string, before string, after string, path string, is_secret boolean"
    )
    tables = {
        "documents": documents(spark, texts),
        "labels": create_df(spark, SCHEMAS["labels"], labels),
        "benchmark": create_df(spark, SCHEMAS["benchmark"], [(0, ITEM)]),
        "findings": create_df(
            spark, findings_schema, [("Hk3vT8mQ1z", "password=", "", "web", True)]
        ),
    }
    data_dir = tmp_path_factory.mktemp("commands")
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}")
    return data_dir


def test_chained_commands_produce_expected_output(spark, folder, monkeypatch):
    monkeypatch.setenv(PSEUDONYM_KEY_ENV_VAR, "a key for this test")
    paths = [f"{folder}/documents"]

    def run(command, *options):
        paths.append(f"{folder}/{command}")
        main(
            [command, "--documents", paths[-2], "--output", paths[-1], *options], spark
        )
        return spark.read.parquet(paths[-1])

    def get_ids(df):
        return [doc_id for (doc_id,) in rows_of(df, "doc_id")]

    def count_words(df):
        return sum(len(split(text)) for (text,) in rows_of(df, "text"))

    assert get_ids(run("drop-toxic", "--labels", f"{folder}/labels")) == [
        *CLEAN,
        COPY,
        LEAK,
        SHORT,
    ]
    assert get_ids(run("drop-copies")) == [*CLEAN, LEAK, SHORT]
    assert get_ids(run("drop-leaks", "--benchmark", f"{folder}/benchmark")) == [
        *CLEAN,
        SHORT,
    ]
    assert get_ids(run("keep-good", "--labels", f"{folder}/labels")) == [*CLEAN]
    redacted_df = run("redact", "--findings", f"{folder}/findings")
    assert get_ids(redacted_df.filter("n_secrets > 0")) == [0] and PASSWORD not in str(
        redacted_df.collect()
    )
    assert ADDRESS in str(redacted_df.collect()) and ADDRESS not in str(
        run("pseudonymise").collect()
    )
    token_counts_df = run(
        "count-tokens", "--tokenizer", f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    assert get_ids(token_counts_df.filter("n_tokens >= 80")) == [*CLEAN]
    mixed_df = run("mix", "--weights", '{"web": 1}', "--budget-share", "0.5")
    assert count_words(mixed_df) == round(count_words(token_counts_df) / 2)
    assert get_ids(run("shard", "--shards", "2")) == get_ids(mixed_df)
    assert sorted(path.name for path in folder.glob("shard/shard=*")) == [
        "shard=0",
        "shard=1",
    ]


def test_cut_repeats_removes_duplicate_passages_and_rejects_existing_output(
    spark, folder
):
    command = [
        "cut-repeats",
        "--documents",
        f"{folder}/documents",
        "--output",
        f"{folder}/cut",
    ]
    main(command, spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command, spark)
    modified_df = spark.read.parquet(f"{folder}/cut").filter("n_removed > 0")
    assert rows_of(modified_df, "doc_id", "n_removed") == [(2, 40), (3, 40)]


def test_pseudonymise_requires_key(spark, folder, monkeypatch):
    monkeypatch.delenv(PSEUDONYM_KEY_ENV_VAR, raising=False)
    command = [
        "pseudonymise",
        "--documents",
        f"{folder}/documents",
        "--output",
        f"{folder}/none",
    ]
    with pytest.raises(ValueError, match=PSEUDONYM_KEY_ENV_VAR):
        main(command, spark)
