"""DuckDB reference queries for the plans in `health`."""

from tickflow.plans.defaults import DEFAULT_AS_OF
from tickflow.plans.shared_sql import READINGS, bucket, timestamp_literal

_IN_RANGE = f"ts BETWEEN {timestamp_literal(DEFAULT_AS_OF)} - INTERVAL 6 HOUR AND {timestamp_literal(DEFAULT_AS_OF)}"

_REPORTS = """
reports AS (
    SELECT DISTINCT ON (consumer, batch_time) *, duration_ms['triggerExecution'] AS duration
    FROM stream_progress
)"""

_LAGS = f"""{_REPORTS},
topics AS (
    SELECT consumer, batch_time, sources[1] AS source,
        unnest(map_keys(sources[1].latest_offset)) AS topic
    FROM reports
),
lags AS (
    SELECT consumer, batch_time, topic, partition_id,
        source.latest_offset[topic][partition_id] - source.end_offset[topic][partition_id] AS lag
    FROM (SELECT *, unnest(map_keys(source.latest_offset[topic])) AS partition_id FROM topics)
)"""

_RATES = f"""{READINGS},
steps AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, series ORDER BY ts) AS previous,
        CASE WHEN value < previous THEN value ELSE value - previous END AS increase
    FROM readings
),
rates AS (
    SELECT *, list_sum((list(increase) OVER span)[2:])
        / ((epoch_us(ts) - min(epoch_us(ts)) OVER span) / 1e6) AS rate
    FROM steps
    WINDOW span AS (PARTITION BY metric, series ORDER BY epoch_us(ts) RANGE 60000000 PRECEDING)
)"""

STREAM_HEALTH_GAUGES = f"""
WITH {_LAGS}
SELECT consumer, batch_time AS ts, 'spark_kafka_lag' AS metric, topic, partition_id,
    CAST(lag AS DOUBLE) AS value
FROM lags
UNION ALL
SELECT consumer, batch_time,
    unnest([
        'spark_input_rows_per_second', 'spark_processed_rows_per_second', 'spark_batch_duration_ms'
    ]),
    '', '',
    unnest([
        coalesce(input_rows_per_second, 0), coalesce(processed_rows_per_second, 0),
        coalesce(duration, 0)
    ])
FROM reports
"""

CONSUMER_LAG_LEVELS = f"""
WITH {_LAGS}
SELECT *, CASE WHEN lag >= 80 THEN 'red' WHEN lag < 80 THEN 'green' END AS level,
    CAST(sum(lag) OVER (PARTITION BY consumer, batch_time) AS BIGINT) AS total_lag,
    CASE WHEN total_lag >= 100 THEN 'red' WHEN total_lag = 99 THEN 'amber'
        WHEN total_lag < 99 THEN 'green' END AS total_level
FROM lags
"""

BATCH_THROUGHPUT_SUMMARY = f"""
WITH {_REPORTS}
SELECT consumer, {bucket("batch_time", 3600)} AS hour_start, count(*) AS n_batches,
    CAST(sum(coalesce(num_input_rows, 0)) AS BIGINT) AS input_rows,
    avg(if(NOT isnan(input_rows_per_second), input_rows_per_second, 0)) AS avg_input_rate,
    avg(if(NOT isnan(processed_rows_per_second), processed_rows_per_second, 0))
        AS avg_processed_rate,
    list_sort(list(coalesce(duration, 0)))[(95 * count(*) + 99) // 100] AS p95_duration_ms,
    max(coalesce(duration, 0)) AS max_duration_ms,
    count(*) FILTER (duration > 30000) AS n_overruns
FROM reports GROUP BY 1, 2
"""

CONSUMER_RESTARTS = f"""
WITH {_REPORTS}
SELECT consumer, batch_time AS restarted_at, lag(batch_time) OVER by_time AS previous_batch_time,
    (epoch_us(batch_time) - epoch_us(previous_batch_time)) / 1e6 AS gap_sec,
    lag(batch_id) OVER by_time AS batch_before, batch_id AS batch_after,
    num_input_rows AS backlog_rows,
    CASE WHEN batch_id > batch_before THEN 'resumed' WHEN batch_id = batch_before THEN 'redone'
        ELSE 'reset' END AS outcome
FROM reports
WINDOW by_time AS (PARTITION BY consumer ORDER BY batch_time)
QUALIFY run_uuid <> lag(run_uuid) OVER by_time
"""

BATCH_DURATION_MODEL = f"""
WITH {_REPORTS}
SELECT consumer, count(*) AS n_batches,
    regr_intercept(duration, num_input_rows) AS overhead_ms,
    regr_slope(duration, num_input_rows) AS ms_per_row,
    CASE WHEN count(DISTINCT duration) > 1 THEN regr_r2(duration, num_input_rows) END AS r_squared,
    CASE WHEN ms_per_row > 0 THEN (30000 - overhead_ms) / ms_per_row END AS rows_per_trigger
FROM reports WHERE duration IS NOT NULL AND num_input_rows IS NOT NULL
GROUP BY consumer HAVING count(DISTINCT num_input_rows) > 1
"""

BATCH_MEMORY_PROFILE = f"""
WITH {_REPORTS}, {READINGS},
memory AS (
    SELECT container, ts, max(value) AS value FROM readings
    WHERE metric = 'container_memory_usage_bytes' GROUP BY ALL
)
SELECT consumer, batch_time, num_input_rows, coalesce(duration, 0) AS duration_ms,
    count(value) AS n_readings, max(value) AS peak_bytes, avg(value) AS avg_bytes
FROM reports LEFT JOIN memory ON container = consumer AND ts >= batch_time
    AND epoch_us(ts) < epoch_us(batch_time) + 1000 * (coalesce(duration, 0) + 5000)
GROUP BY 1, 2, 3, 4
"""

FLEET_LAG_TIMELINE = f"""
WITH {READINGS},
reach AS (
    SELECT series, ts, value, unnest(generate_series(
        {bucket("ts", 60)}, ts + INTERVAL 5 MINUTE, INTERVAL 1 MINUTE
    )) AS eval_time
    FROM readings WHERE metric = 'spark_kafka_lag'
),
contributions AS (
    SELECT eval_time, series, arg_max(value, ts) AS value FROM reach
    WHERE ts <= eval_time AND eval_time < ts + INTERVAL 5 MINUTE GROUP BY ALL
)
SELECT eval_time, count(*) AS n_series, sum(value) AS total_lag, max(value) AS max_lag,
    CASE WHEN total_lag >= 100 THEN 'red' WHEN total_lag >= 99 THEN 'amber' ELSE 'green' END
        AS level
FROM contributions GROUP BY eval_time
"""

TOPIC_THROUGHPUT = f"""
WITH {_RATES}
SELECT series, ts, topic, partition_id, rate FROM rates
WHERE metric = 'kafka_topic_partition_current_offset'
"""

CONTAINER_CPU_USAGE = f"""
WITH {_RATES}
SELECT series, container, max(ts) AS last_ts, arg_max(rate, ts) AS last_rate, max(rate) AS peak_rate
FROM rates
WHERE metric = 'container_cpu_usage_seconds_total' AND contains(container, 'spark')
    AND rate IS NOT NULL AND {_IN_RANGE}
GROUP BY ALL
"""

CONTAINER_MEMORY_USAGE = f"""
WITH {READINGS}
SELECT series, {bucket("ts", 60)} AS minute_start, container, count(*) AS n_readings,
    avg(value) AS avg_bytes, max(value) AS peak_bytes, arg_max(value, ts) AS last_bytes
FROM readings WHERE metric = 'container_memory_usage_bytes' AND contains(container, 'spark')
GROUP BY ALL
"""

LAST_READINGS = f"""
WITH {READINGS}
SELECT metric, series, ts, value, (epoch_us({timestamp_literal(DEFAULT_AS_OF)}) - epoch_us(ts)) / 1e6 AS age_sec
FROM readings WHERE {_IN_RANGE}
QUALIFY row_number() OVER (PARTITION BY metric, series ORDER BY ts DESC) = 1
"""

FROZEN_GAUGES = f"""
WITH {READINGS},
steps AS (
    SELECT series, ts, value, lead(ts) OVER by_time IS NULL AS is_newest,
        (value = lag(value) OVER by_time AND ts <= lag(ts) OVER by_time + INTERVAL 60 SECOND)
            IS NOT TRUE AS starts
    FROM readings WHERE metric = 'spark_batch_duration_ms'
    WINDOW by_time AS (PARTITION BY series ORDER BY ts)
),
stretches AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY series ORDER BY ts) AS stretch FROM steps
)
SELECT series, min(ts) AS frozen_from, max(ts) AS frozen_to, value, count(*) AS n_readings,
    bool_or(is_newest) AS is_ongoing
FROM stretches GROUP BY series, stretch, value HAVING max(ts) >= min(ts) + INTERVAL 120 SECOND
"""
