"""Mix sources according to target weights, with exact word counts.

Each source's documents are sampled in a deterministic random order, over multiple epochs if needed,
until the source's word budget is reached. A document's offset is a two-level prefix sum of sizes:
across the totals of the sort key's ranges, then within each range. No task sorts an entire source,
and the documents are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.columns import (
    WORD,
    matches,
    pack_passthrough_columns,
    text_or_empty,
    unpack_passthrough_columns,
    unique_column_names,
    words,
)
from tickflow.operators.series import Series, alias_columns, cumulative_frame
from tickflow.sources.workspace import create_session_workspace

# Adds a `weight` column to a DataFrame with one (`source`, `source_size`) row per source.
WeightingFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightingFunction:
    """Return a function that weights sources by name. Unlisted sources count as zero weight."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights can't be negative")
    columns = [
        pa.array(weights.keys(), pa.string()),
        pa.array(weights.values(), pa.float64()),
    ]

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = sources.sparkSession.createDataFrame(
            pa.table(columns, ["name", "weight"])
        )
        return sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        ).drop("name")

    return add_weights


def round_robin_weights(*weights: float) -> WeightingFunction:
    """Return a function that weights sources round-robin, in code point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        prefix_key = F.struct(F.isnull("source"), F.substring("source", 1, 3))
        ranked_df = Series([], ["source"], prefix_key).numbered(sources, "rank")
        weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn("weight", F.lit(list(weights))[weight_idx]).drop(
            "rank"
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weigh: WeightingFunction,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    range_bits: int | None = None,
) -> DataFrame:
    """Compute the number of words to sample from each document.

    A null source is treated like any other source. Texts that are null or have no words have size 0
    and are never sampled. Duplicate rows count separately. The four output columns replace any
    existing columns with the same names.

    Args:
        docs: Documents with a `source` column. All columns are passed through.
        weigh: Assigns weights to sources; see `named_weights` and `round_robin_weights`.
        budget_share: Total word budget, as a fraction of the corpus word count.
        max_epochs: Maximum passes over a source. Any shortfall is redistributed to other sources.
        seed: Seed for the random order.
        range_bits: Each source is sorted in 2 ** `range_bits` ranges of roughly equal size. This
            doesn't affect the result. Defaults to a few ranges per shuffle partition.

    Returns:
        `docs` with `size` (word count), the `source_size` and `target` of the row's source, and
        `taken` (words sampled across all epochs). For each source, `taken` sums to its target,
        rounded to a whole word.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = range_bits or n_partitions.bit_length() + 3
    size_col, order_col, source_col, range_col, plan_col = unique_column_names(
        docs, "size", "order", "source", "part", "plan"
    )
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    keyed_df = docs.withColumns(
        {
            size_col: F.size(words(text_or_empty())).cast("long"),
            order_col: sort_key,
            # Wrapping in an array makes the key null-safe, so the join and window share a shuffle.
            source_col: F.array(F.col("source").cast("string")),
            range_col: F.shiftright(sort_key, 64 - range_bits),
        }
    )
    materialise = create_session_workspace(docs.sparkSession, "mixing").keep
    range_sizes = keyed_df.groupBy(F.col("source").cast("string"), range_col).agg(
        F.sum(size_col)
    )
    range_totals = materialise(range_sizes.toDF("source", "part", "size"))
    sources = materialise(
        weigh(range_totals.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    range_budgets = _plan_range_budgets(
        range_totals, capped_targets(sources, budget_share, max_epochs)
    )
    range_window = Window.partitionBy(source_col, range_col).orderBy(
        order_col, "doc_id", size_col
    )
    doc_size = F.col(size_col)
    range_plan = F.col(plan_col)
    word_offset = (
        range_plan["offset"]
        + F.sum(doc_size).over(cumulative_frame(range_window))
        - doc_size
    )
    partial_epoch_words = F.least(
        doc_size, F.greatest(range_plan["rest"] - word_offset, F.lit(0))
    )
    output_columns = {
        "size": doc_size,
        "source_size": range_plan["source_size"],
        "target": range_plan["target"],
        "taken": range_plan["epochs"] * doc_size + partial_epoch_words,
    }
    joined_df = keyed_df.join(
        range_budgets.toDF(source_col, range_col, plan_col),
        [source_col, range_col],
        "left",
    )
    return joined_df.withColumns(output_columns).drop(
        size_col, order_col, source_col, range_col, plan_col
    )


def mix_sources(
    docs: DataFrame, weigh: WeightingFunction, **options: float
) -> DataFrame:
    """Run `plan_mix` with `options` and emit one row for each time a document is sampled.

    If a source's budget runs out mid-document, the last copy of that document is truncated. All
    other values are unchanged, and documents without words are dropped.
    """
    packed_df = docs.select("doc_id", "text", "source", pack_passthrough_columns(docs))
    planned_df = plan_mix(packed_df, weigh, **options).filter(F.col("taken") > 0)
    remaining_words = F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    words_with_whitespace = matches(F.col("text"), rf"\G[\x20\x09-\x0D]*+{WORD}")
    truncated_text = F.array_join(
        F.slice(words_with_whitespace, 1, F.col("left").cast("int")), ""
    )
    text = F.when(F.col("left") < F.col("size"), truncated_text).otherwise(
        F.col("text")
    )
    return planned_df.withColumn("left", remaining_words).select(
        alias_columns(unpack_passthrough_columns(docs, text))
    )


def capped_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target`: its share of the budget, capped at `max_epochs` times its size.

    Uses water-filling: all uncapped sources get the same number of words per unit of `weight`.
    Excess budget from capped sources raises that level until no more sources reach their cap.
    Each iteration runs one aggregation.
    """
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    cap = max_epochs * F.col("source_size")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or not next_level > level:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = next_level


def _plan_range_budgets(range_totals: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each range's word offset and source budget, as full `epochs` plus `rest` words."""
    n_words = F.bround("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    epoch_columns = {
        "epochs": ((n_words - n_words % source_size) / source_size).cast("long"),
        "rest": n_words % source_size,
    }
    offset = F.sum("size").over(Window.partitionBy("source").orderBy("part")) - F.col(
        "size"
    )
    ranges, budgets = (
        df.withColumn("source", F.array("source")) for df in (range_totals, targets)
    )
    return (
        ranges.withColumn("offset", offset)
        .join(budgets.withColumns(epoch_columns), "source")
        .select(
            "source",
            "part",
            F.struct("offset", "source_size", "target", "epochs", "rest"),
        )
    )
