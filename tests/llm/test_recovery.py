"""Test that operators with a shuffle return the same result after shuffle files are lost."""

from __future__ import annotations

from functools import partial

import pytest

from tests.llm.support import documents, generate_text
from tickflow.llm.mixing import mix_sources, round_robin_weights
from tickflow.llm.sharding import assign_shards
from tickflow.llm.simhash import drop_near_duplicates
from tickflow.llm.substrings import remove_repeated_passages

OPERATORS = {
    "substrings": remove_repeated_passages,
    "near duplicates": drop_near_duplicates,
    "mixing": partial(mix_sources, weigh=round_robin_weights(3, 1)),
    "sharding": partial(assign_shards, n_shards=4),
}


def simulate_shuffle_loss(spark):
    """Unregister all shuffle map outputs, as Spark does when their executor is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", OPERATORS)
def test_output_is_unchanged_after_shuffle_loss(spark, name):
    rows = [
        (
            i,
            f"{generate_text(i % 70, 40)} {generate_text(i % 90, 9)}",
            "en",
            "ab"[i % 2],
        )
        for i in range(700)
    ]
    result_df = OPERATORS[name](documents(spark, rows).repartition(5))
    expected = sorted(result_df.collect())
    simulate_shuffle_loss(spark)
    assert expected and sorted(result_df.collect()) == expected
