"""Batch backfills from the topic to the lake: late data recovery and schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow.functions.times import event_date
from tickflow.operators.keyed import first_per_key, filter_new_rows
from tickflow.operators.records import flatten_ticks
from tickflow.schemas import RECORD_KEY
from tickflow.sources.tables import ParquetTable
from tickflow.sources.workspace import Workspace


def get_earliest_records(ticks: DataFrame) -> DataFrame:
    """Return the earliest record by Kafka timestamp for each non-null `event_id`."""
    ticks_with_id = ticks.filter(F.col("event_id").isNotNull())
    return first_per_key(ticks_with_id, ["event_id"], ["kafka_timestamp", *RECORD_KEY])


def evolve_lake_schema(
    records: DataFrame, lake: ParquetTable, new_fields: StructType
) -> ParquetTable:
    """Add a lake column for each new message field, and append any missing events.

    Existing files are unchanged: old rows read as null in the new columns, and readers of the old
    schema still see every row. The job is idempotent. Returns the lake with its evolved schema.
    """
    old_fields = lake.as_stored().spec.schema.fields
    evolved_lake = lake.evolve(
        StructType(
            [*old_fields, *(field for field in new_fields if field not in old_fields)]
        )
    )
    deduped_df = get_earliest_records(flatten_ticks(records, evolved_lake.spec.schema))
    evolved_lake.append(filter_new_rows(deduped_df, evolved_lake.read(), ["event_id"]))
    return evolved_lake


def reconcile_topic(
    records: DataFrame, lake: ParquetTable, workspace: Workspace
) -> DataFrame:
    """Append the earliest record of each missing event, and return reconciliation counts.

    Run this while ingestion is stopped, over records it has already consumed. The result has one
    row per Kafka partition and log date, where `n_records` is the sum of `n_without_id`,
    `n_repeats` (duplicates), `n_landed` (already ingested) and `n_recovered` (added by this job).
    """
    ticks = workspace.keep(flatten_ticks(records, lake.spec.schema))
    recovered_df = workspace.keep(
        filter_new_rows(get_earliest_records(ticks), lake.read(), ["event_id"])
    )
    lake.append(recovered_df)

    keys = ["kafka_partition", "log_date"]

    def count_rows(df: DataFrame, count_col: str) -> DataFrame:
        dated_df = df.withColumn("log_date", event_date("kafka_timestamp"))
        return dated_df.groupBy(keys).agg(F.count("*").alias(count_col))

    counts = (
        count_rows(ticks, "n_records")
        .join(
            count_rows(ticks.filter(F.col("event_id").isNull()), "n_without_id"),
            keys,
            "left",
        )
        .join(count_rows(get_earliest_records(ticks), "n_first"), keys, "left")
        .join(count_rows(recovered_df, "n_recovered"), keys, "left")
        .fillna(0)
    )
    return counts.select(
        *keys,
        "n_records",
        "n_without_id",
        (F.col("n_records") - F.col("n_without_id") - F.col("n_first")).alias(
            "n_repeats"
        ),
        (F.col("n_first") - F.col("n_recovered")).alias("n_landed"),
        "n_recovered",
    )
