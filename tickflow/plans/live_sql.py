"""DuckDB reference queries for the final output of the plans in `live`."""

from tickflow.plans.shared_sql import (
    OBSERVATIONS,
    READINGS,
    bucket,
    indicators_cte,
    epoch_seconds,
)

_LOG_DELAY = f"{epoch_seconds('kafka_timestamp')} - {epoch_seconds('event_time')}"

STREAM_LATEST_INDICATORS = f"""
WITH {OBSERVATIONS}, {indicators_cte("observations")}
SELECT id, symbol, price, change_1min, change_5min, sma, volatility, event_time
FROM enriched WHERE is_latest
"""

STREAM_PRICE_CANDLES = f"""
SELECT id, {bucket("event_time", 60)} AS minute_start,
    first(current_price ORDER BY event_time, current_price) AS open_price,
    max(current_price) AS high_price, min(current_price) AS low_price,
    last(current_price ORDER BY event_time, current_price) AS close_price,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM raw_ticks
WHERE id IS NOT NULL AND event_time IS NOT NULL AND current_price > 0 AND isfinite(current_price)
GROUP BY ALL
"""

STREAM_EVENT_HISTORY = f"""
SELECT * FROM served_events
UNION ALL
SELECT event_id, event_time, producer_time, producer_id, id, symbol, current_price, kafka_timestamp
FROM raw_ticks ANTI JOIN served_events USING (id, event_time)
WHERE id IS NOT NULL AND {_LOG_DELAY} <= 1020
QUALIFY row_number() OVER (
    PARTITION BY id, event_time ORDER BY kafka_timestamp, kafka_partition, kafka_offset
) = 1
"""

STREAM_SLIDING_VOLUME = f"""
SELECT producer_id, {bucket("kafka_timestamp", 120)} - to_minutes(minutes_back) AS window_start,
    count(*) AS n_rows,
    count(*) FILTER (event_time IS NULL OR {_LOG_DELAY} > 420) AS n_stale,
    count(*) FILTER (current_price IS NULL) AS n_unpriced
FROM (SELECT *, unnest(range(0, 20, 2)) AS minutes_back FROM raw_ticks)
WHERE producer_id IS NOT NULL
GROUP BY ALL
"""

STREAM_FEED_SESSIONS = """
WITH steps AS (
    SELECT producer_id, id, kafka_timestamp,
        kafka_timestamp > INTERVAL 120 SECOND + lag(kafka_timestamp) OVER (
            PARTITION BY producer_id ORDER BY kafka_timestamp
        ) AS follows_gap
    FROM raw_ticks WHERE producer_id IS NOT NULL
),
sessions AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (
        PARTITION BY producer_id ORDER BY kafka_timestamp
    ) AS number
    FROM steps
)
SELECT producer_id, min(kafka_timestamp) AS session_start, max(kafka_timestamp) AS session_end,
    count(*) AS n_rows, count(DISTINCT id) AS n_assets
FROM sessions GROUP BY producer_id, number
"""

STREAM_SERVING_DELAY = f"""
SELECT DISTINCT kafka_partition, kafka_offset, event_id, id, processing_time, data_status,
    {epoch_seconds("processing_time")} - {epoch_seconds("kafka_timestamp")} AS wait_sec
FROM raw_ticks JOIN served_metadata USING (event_id)
WHERE processing_time BETWEEN kafka_timestamp AND kafka_timestamp + INTERVAL 20 MINUTE
"""

STREAM_LAG_ALERTS = f"""
WITH {READINGS},
states AS (
    SELECT series, ts, value, value >= 80 AS is_red,
        is_red <> lag(value >= 80, 1, false) OVER (PARTITION BY series ORDER BY ts) AS is_change
    FROM readings WHERE metric = 'spark_kafka_lag'
),
periods AS (
    SELECT *,
        max(ts) FILTER (is_change AND is_red) OVER (PARTITION BY series ORDER BY ts) AS raised_at
    FROM states
)
SELECT series, ts, CASE WHEN is_red THEN 'raised' ELSE 'cleared' END AS action, value, raised_at,
    max(value) OVER (PARTITION BY series, raised_at ORDER BY ts) AS peak_lag
FROM periods QUALIFY is_change
"""
