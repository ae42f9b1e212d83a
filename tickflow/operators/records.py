"""Parse Kafka records into ticks and validate them against the message contract.

Parsing and validation are row-level operations, so they work on streaming and batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow.functions.evaluation import prevent_inlining
from tickflow.functions.json_values import (
    cast_variant,
    json_type,
    parse_json_strict,
    decode_utf8,
)
from tickflow.functions.messages import parse_tick
from tickflow.functions.times import event_date, parse_timestamp
from tickflow.schemas import MESSAGE_FIELDS, RAW_TICKS

_ID_FIELDS = ("event_id", "id")


def decode_records(kafka_df: DataFrame) -> DataFrame:
    """Select the partition, offset, timestamp and payload from Spark's Kafka source."""
    return kafka_df.select(
        F.col("partition").cast("long").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("value").alias("payload"),
    )


def parse_message_fields(records: DataFrame) -> DataFrame:
    """Parse the twelve message fields. Timestamps remain strings; unparseable values are null."""
    return _with_parsed_message(records).select(*MESSAGE_FIELDS)


def flatten_ticks(
    records: DataFrame, schema: StructType = RAW_TICKS.schema
) -> DataFrame:
    """Flatten records into the data lake schema. Malformed payloads yield nulls and never raise.

    Args:
        schema: The target schema. Columns not in `RAW_TICKS` are read from message fields of the
            same name.
    """
    extra_fields = {
        field.name: field.dataType
        for field in schema
        if field.name not in RAW_TICKS.columns
    }
    cast_cols = {
        name: cast_variant(F.col(name), data_type)
        for name, data_type in extra_fields.items()
    }
    return (
        _with_parsed_timestamps(_with_parsed_message(records, tuple(extra_fields)))
        .withColumns(cast_cols)
        .select(schema.names)
    )


def check_messages(records: DataFrame) -> DataFrame:
    """Validate records, returning raw ticks with their `payload` and first rejection `reason`."""
    has_producer_time = F.col("message.producer_time").isNotNull()
    reason = (
        F.when(payload_bytes() == 0, "empty")
        .when(F.col("message").isNull(), "malformed")
        .when(json_type(F.col("event_id")) != "string", "no_event_id")
        .when(json_type(F.col("id")) != "string", "no_asset_id")
        .when(F.col("event_time").isNull(), "bad_event_time")
        .when(has_producer_time & F.col("producer_time").isNull(), "bad_producer_time")
        .when(F.col("has_bad_number"), "bad_number")
    )
    return (
        _with_parsed_timestamps(_with_parsed_message(records, untyped=_ID_FIELDS))
        .withColumn("reason", reason)
        .withColumns({name: F.col(name).try_cast("string") for name in _ID_FIELDS})
        .select(*RAW_TICKS.columns, "payload", "reason")
    )


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return F.coalesce(F.length("payload"), F.lit(0)).cast("long")


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report record counts and first and last seen times by producer, field and JSON type.

    A declared field absent from a message gets the type `missing`. There are few distinct message
    schemas, so records are pre-aggregated by schema before the fields are exploded.
    """
    field_map = parse_json_strict(decode_utf8(F.col("payload")), "map<string,variant>")
    # Reverse the arrays so that looking up a duplicate key finds its last occurrence.
    messages_df = (
        records.select("kafka_timestamp", prevent_inlining(field_map).alias("members"))
        .filter(F.col("members").isNotNull())
        .withColumn("names", F.reverse(F.map_keys("members")))
        .withColumn("values", F.reverse(F.map_values("members")))
    )
    producer_id = F.get(
        "values", (F.array_position("names", "producer_id") - 1).cast("int")
    )
    schema_counts_df = messages_df.groupBy(
        F.when(json_type(producer_id) == "string", producer_id.cast("string")).alias(
            "producer_id"
        ),
        "names",
        F.transform("values", json_type).alias("types"),
    ).agg(
        F.count("*").alias("n_records"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    declared_fields = F.lit(list(MESSAGE_FIELDS))
    field_index = (F.array_position("names", F.col("field_name")) - 1).cast("int")
    return (
        schema_counts_df.withColumn(
            "field_name", F.explode(F.array_union("names", declared_fields))
        )
        .withColumn(
            "json_type", F.coalesce(F.get("types", field_index), F.lit("missing"))
        )
        .groupBy("producer_id", "field_name", "json_type")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("is_declared", F.col("field_name").isin(*MESSAGE_FIELDS))
    )


def summarise_new_field_usage(ticks: DataFrame) -> DataFrame:
    """Count total, priced and traced rows, and trace hops, by date, producer and `quote_unit`."""
    return ticks.groupBy("event_date", "producer_id", "quote_unit").agg(
        F.count("*").alias("n_rows"),
        F.count("current_price").alias("n_priced"),
        F.count("trace").alias("n_traced"),
        F.sum(F.coalesce(F.array_size("trace.hops"), F.lit(0))).alias("n_hops"),
    )


def _with_parsed_message(
    records: DataFrame, untyped: tuple[str, ...] = ()
) -> DataFrame:
    message = prevent_inlining(parse_tick(F.col("payload"), untyped))
    return records.withColumn("message", message).select("*", "message.*")


def _with_parsed_timestamps(df: DataFrame) -> DataFrame:
    timestamp_cols = {
        name: parse_timestamp(F.col(name)) for name in ("event_time", "producer_time")
    }
    return df.withColumns(timestamp_cols).withColumn(
        "event_date", event_date("event_time")
    )
