"""Test that the random forest separates secrets from false positives on held-out data.

All keys and passwords in this module are randomly generated test data.
"""

from __future__ import annotations

import re
import string
from random import Random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_COLUMNS,
    LONG_TEXT,
    assert_preserves_columns,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_column, create_df, rows_of
from tickflow.llm.forest import Forest
from tickflow.llm.secret_scan import (
    candidate_features,
    fit_secret_filter,
    frequent_words,
    scan_secrets,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def findings(seeds):
    """For each seed, yield labelled secrets and hard negatives that each differ in one respect."""
    for seed in seeds:
        rng, prefix = Random(seed), generate_text(seed, 6)
        hex_token = "".join(rng.choices("0123456789abcdef", k=40))
        alnum_token = "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        yield hex_token, f'{prefix} token = "', '" ta', "app/main.py", True
        yield hex_token, f'{prefix} commit = "', '" ta', "app/main.py", False
        yield hex_token, f'{prefix} token = "', '" ta', "tests/main.py", False
        yield alnum_token, f"{prefix} ", " ta", "app/main.py", True
        yield generate_text(seed, 20).replace(" ", "")[
            :32
        ], f"{prefix} ", " ta", "app/main.py", False
        yield alnum_token[:12], f"{prefix} password=", " ta", ".env", True
        yield "x" * 12, f"{prefix} password=", " ta", ".env", False


@pytest.fixture(scope="module")
def model(spark):
    dictionary = frequent_words(documents(spark, [generate_text(0, 3000)]), 300)
    return fit_secret_filter(
        create_df(spark, FINDINGS_SCHEMA, findings(range(60))), dictionary
    )


def test_forest_sql_matches_spark_ml_predictions(spark):
    rng = Random(0)
    points = [(rng.random(), rng.gauss(0, 1e-5)) for _ in range(300)]
    rows = sorted(
        (float((x > 0.5) != (y > 0) or rng.random() < 0.1), x, y) for x, y in points
    )
    train_df = create_df(spark, "label double, x double, y double", rows).coalesce(1)
    features_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        train_df
    )
    expected_df = (
        RandomForestRegressor(numTrees=5, maxDepth=4, seed=0)
        .fit(features_df)
        .transform(features_df)
    )
    actual_df = train_df.selectExpr(
        "x", Forest.fit(train_df, 5, 4).as_sql("struct(x, y)")
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df.select("x", "prediction")))


def test_extracts_candidate_features(spark):
    input_cols = map(F.lit, ("OpenDoor77", "the API_KEY = '", None, "docs/setup.md"))
    features = (
        spark.range(1)
        .select(candidate_features(*input_cols, ["open", "doo", "door"]))
        .first()[0]
    )
    assert (features.length, features.class_transitions) == (10, 0.4)
    assert (features.dictionary_coverage, features.digits) == pytest.approx((0.8, 0.2))
    assert (features.is_assigned, features.after_secret_word, features.in_samples) == (
        1,
        1,
        1,
    )
    assert (features.after_harmless_word, features.in_settings) == (0, 0)


def test_redacts_held_out_secrets_and_preserves_non_secrets(spark, model, capsys):
    held_out = list(findings(range(100, 130)))
    rows = [
        (i, finding[1] + finding[0] + finding[2], "en", finding[3])
        for i, finding in enumerate(held_out)
    ]
    scanned_df = scan_secrets(documents(spark, rows), model)
    scanned_df.explain()
    assert not re.search("Python|Pandas|UDF|Exchange", capsys.readouterr().out)
    expected = [
        before + ("[SECRET]" if is_secret else value) + after
        for value, before, after, _, is_secret in held_out
    ]
    assert collect_column(scanned_df, "doc_id", "text") == expected


def test_lists_all_secrets_in_order_for_long_text(spark, model):
    injected = [
        finding for finding in findings(range(200, 400)) if finding[3] == "app/main.py"
    ]
    text = "\n".join(before + value + after for value, before, after, *_ in injected)
    row = scan_secrets(
        documents(spark, [f"{'ab' * 200_000} {LONG_TEXT} {text}"]), model
    ).first()
    assert row.n_candidates == len(injected) + 1
    assert [secret.value for secret in row.secrets] == [
        finding[0] for finding in injected if finding[4]
    ]


def test_handles_edge_case_rows(odd_docs, no_docs, model):
    scanned_df = scan_secrets(odd_docs, model)
    assert rows_of(scanned_df, *DOCUMENT_COLUMNS) == rows_of(
        odd_docs, *DOCUMENT_COLUMNS
    )
    assert_preserves_columns(scanned_df, "n_candidates", "secrets")
    assert (
        scan_secrets(no_docs, model).collect() == [] and frequent_words(no_docs) == []
    )


def test_redacts_all_candidates_without_valid_training_data(spark):
    invalid_df = create_df(
        spark, FINDINGS_SCHEMA, [(None, "", "", "", True), ("value", "", "", "", None)]
    )
    docs = documents(spark, ["id: abcdefgh, b"])
    assert (
        scan_secrets(docs, fit_secret_filter(invalid_df, [])).first().text
        == "id: [SECRET], b"
    )


def test_fits_on_single_class_with_nulls_and_duplicates(spark):
    negatives_df = create_df(
        spark, FINDINGS_SCHEMA, [("", None, None, None, False)] * 2
    )
    docs = documents(spark, ["id: abcdefgh"])
    assert scan_secrets(docs, fit_secret_filter(negatives_df, [])).first().secrets == []
