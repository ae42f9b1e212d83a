"""Schemas, keys and storage layouts for all tables. Columns are always resolved by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
BIGINT = LongType()
INT = IntegerType()
TIME = TimestampType()
DATE = DateType()
BOOLEAN = BooleanType()
BYTES = BinaryType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and storage layout.

    Attributes:
        keys: Primary key columns, which are non-null and unique in combination.
        partition_column: The date or hour column that the table is partitioned by, if any.
        time_column: The timestamp that the partition is derived from. If unset, the partition
            column is part of the schema.
        sort_by: Sort order within each file, which lets scans skip row groups.
        is_hourly: Partition by hour instead of by day, so that frequent merges rewrite less data.
        n_buckets: Number of key hash buckets per day, so that merges rewrite only affected buckets.
        is_indexed: Maintain a key index, for growing tables whose key has no time column.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    partition_column: str | None = None
    time_column: str | None = None
    sort_by: tuple[str, ...] = ()
    is_hourly: bool = False
    n_buckets: int | None = None
    is_indexed: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.schema.fieldNames()

    @property
    def key_fixes_partition(self) -> bool:
        """Whether a row's partition can be derived from its primary key."""
        return self.time_column in self.keys

    def unkeyed(self, suffix: str) -> TableSpec:
        """Return a spec with a suffixed name, the same schema, and no key or partitioning."""
        return TableSpec(f"{self.name}_{suffix}", self.schema)


# Quote fields from the provider, and envelope fields added by the producer.
NUMBER_FIELDS = ("current_price", "market_cap", "total_volume", "high_24h", "low_24h")
QUOTE_FIELDS = ("id", "symbol", *NUMBER_FIELDS, "last_updated")
ENVELOPE_FIELDS = ("event_id", "event_time", "producer_time", "producer_id")
MESSAGE_FIELDS = (*ENVELOPE_FIELDS, *QUOTE_FIELDS)

OBSERVATION_KEY = ("id", "event_time")
RECORD_KEY = ("kafka_partition", "kafka_offset")

_DELIVERY_COLUMNS = {
    "event_id": TEXT,
    "event_time": TIME,
    "producer_time": TIME,
    "producer_id": TEXT,
    "id": TEXT,
    "symbol": TEXT,
}
_INDICATOR_COLUMNS = dict.fromkeys(
    ("change_1min", "change_5min", "sma", "volatility"), DOUBLE
)
_METRIC_COLUMNS = {
    "id": TEXT,
    "event_time": TIME,
    "price": DOUBLE,
    "price_1min_ago": DOUBLE,
    "price_5min_ago": DOUBLE,
    **_INDICATOR_COLUMNS,
}
_TICK_SCHEMA = build_schema(
    **_DELIVERY_COLUMNS,
    **dict.fromkeys(NUMBER_FIELDS, DOUBLE),
    last_updated=TEXT,
    kafka_timestamp=TIME,
    kafka_partition=BIGINT,
    kafka_offset=BIGINT,
    event_date=DATE,
)
_LEADERBOARD_SCHEMA = build_schema(
    processing_time=TIME, rank=INT, id=TEXT, symbol=TEXT, change_5min=DOUBLE
)
_EVENT_DATE_PARTITIONING = {
    "partition_column": "event_date",
    "time_column": "event_time",
    "sort_by": OBSERVATION_KEY,
}
_RUN_DATE_PARTITIONING = {
    "partition_column": "run_date",
    "time_column": "processing_time",
}

# Feed and lake tables.
POLL_RESPONSES = TableSpec(
    "poll_responses",
    build_schema(
        poll_id=BIGINT,
        producer_id=TEXT,
        fetched_at=TIME,
        requested_ids=ArrayType(TEXT),
        status_code=INT,
        body=TEXT,
    ),
)
TICK_RECORDS = TableSpec(
    "tick_records",
    build_schema(
        kafka_partition=BIGINT, kafka_offset=BIGINT, kafka_timestamp=TIME, payload=BYTES
    ),
)
RAW_TICKS = TableSpec(
    "raw_ticks", _TICK_SCHEMA, partition_column="event_date", sort_by=("event_time",)
)
BRONZE = TableSpec(
    "bronze",
    _TICK_SCHEMA,
    ("event_id",),
    partition_column="event_date",
    n_buckets=16,
    is_indexed=True,
)
# Optional message fields added by newer producers.
EVOLVED_MESSAGE_FIELDS = build_schema(
    quote_unit=TEXT, trace=build_schema(id=TEXT, hops=ArrayType(BIGINT))
)

# Serving tables.
EVENTS = TableSpec(
    "events",
    build_schema(**_DELIVERY_COLUMNS, price=DOUBLE, ingestion_time=TIME),
    OBSERVATION_KEY,
    **_EVENT_DATE_PARTITIONING,
)
METADATA = TableSpec(
    "metadata",
    build_schema(
        event_id=TEXT,
        processing_time=TIME,
        run_id=BIGINT,
        lateness_sec=BIGINT,
        ingestion_delay_sec=BIGINT,
        data_status=TEXT,
    ),
    ("event_id",),
    **_RUN_DATE_PARTITIONING,
    is_indexed=True,
)
METRICS = TableSpec(
    "metrics",
    build_schema(**_METRIC_COLUMNS),
    OBSERVATION_KEY,
    **_EVENT_DATE_PARTITIONING,
)
LATEST = TableSpec(
    "latest",
    build_schema(
        id=TEXT, symbol=TEXT, price=DOUBLE, **_INDICATOR_COLUMNS, event_time=TIME
    ),
    ("id",),
)
GAINERS = TableSpec(
    "gainers",
    _LEADERBOARD_SCHEMA,
    ("processing_time", "rank"),
    **_RUN_DATE_PARTITIONING,
)
LOSERS = TableSpec(
    "losers", _LEADERBOARD_SCHEMA, ("processing_time", "rank"), **_RUN_DATE_PARTITIONING
)

SERVING_TABLES = (EVENTS, METADATA, METRICS, LATEST, GAINERS, LOSERS)
STAGED_TABLES = (EVENTS, METADATA, METRICS)
STAGING_TABLES = tuple(spec.unkeyed("staging") for spec in STAGED_TABLES)

BACKFILLED_METRICS = TableSpec(
    "backfilled_metrics",
    build_schema(**_METRIC_COLUMNS, is_latest=BOOLEAN),
    OBSERVATION_KEY,
    **_EVENT_DATE_PARTITIONING,
)

# Monitoring tables. Offsets are nested maps of topic -> partition -> offset.
OFFSETS = MapType(TEXT, MapType(TEXT, BIGINT))
STREAM_PROGRESS = TableSpec(
    "stream_progress",
    build_schema(
        consumer=TEXT,
        run_uuid=TEXT,
        batch_id=BIGINT,
        batch_time=TIME,
        num_input_rows=BIGINT,
        input_rows_per_second=DOUBLE,
        processed_rows_per_second=DOUBLE,
        duration_ms=MapType(TEXT, BIGINT),
        sources=ArrayType(
            build_schema(
                start_offset=OFFSETS, end_offset=OFFSETS, latest_offset=OFFSETS
            )
        ),
    ),
)
METRIC_SAMPLES = TableSpec(
    "metric_samples",
    build_schema(metric=TEXT, labels=MapType(TEXT, TEXT), ts=TIME, value=DOUBLE),
)
GAUGE_SAMPLES = TableSpec(
    "gauge_samples",
    build_schema(
        consumer=TEXT, ts=TIME, metric=TEXT, topic=TEXT, partition_id=TEXT, value=DOUBLE
    ),
    ("consumer", "ts", "metric", "topic", "partition_id"),
    partition_column="sample_date",
    time_column="ts",
)
