"""Feed heartbeats, stored in a small table inside the lake.

The lake is partitioned by event time, and a new record can carry a quote of any age. This table is
partitioned by Kafka timestamp, so an idle feed can be detected without scanning the whole lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import MINUTE, floor_to
from tickflow.schemas import TIME, TableSpec, build_schema
from tickflow.sources.tables import ParquetTable

HEARTBEATS = TableSpec(
    "heartbeats",
    build_schema(kafka_timestamp=TIME),
    partition_column="log_date",
    time_column="kafka_timestamp",
)


def get_heartbeats_table(lake: ParquetTable) -> ParquetTable:
    """Return the heartbeats table written at ingest. Its directory is hidden from lake readers."""
    return ParquetTable(lake.spark, f"{lake.path}/_{HEARTBEATS.name}", HEARTBEATS)


def record_heartbeats(ticks: DataFrame, heartbeats: ParquetTable) -> None:
    """Append the min and max Kafka timestamp per minute for records that have a producer ID.

    Any interval of a minute or more that contains such a record also contains a heartbeat.
    """
    kafka_ts = F.col("kafka_timestamp")
    by_minute = ticks.filter(F.col("producer_id").isNotNull()).groupBy(
        floor_to(kafka_ts, MINUTE)
    )
    bounds = by_minute.agg(F.array(F.min(kafka_ts), F.max(kafka_ts)).alias("ends"))
    heartbeats.append(bounds.select(F.explode("ends").alias("kafka_timestamp")))
