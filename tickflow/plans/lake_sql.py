"""DuckDB reference queries for the plans in `lake`."""

from tickflow.plans.defaults import DEFAULT_AS_OF
from tickflow.plans.shared_sql import bucket, timestamp_literal, epoch_seconds

LAKE_DAY_SUMMARY = """
SELECT event_date, count(*) AS n_rows, count(DISTINCT (kafka_partition, kafka_offset)) AS n_records,
    count(DISTINCT id) AS n_assets,
    min(kafka_timestamp) AS first_logged, max(kafka_timestamp) AS last_logged
FROM raw_ticks GROUP BY ALL
"""

LAKE_RETENTION = f"""
SELECT event_date,
    CASE WHEN event_date < CAST({timestamp_literal(DEFAULT_AS_OF)} AS DATE) - 2
        THEN 'removed' ELSE 'kept' END AS action,
    count(*) AS rows_before,
    CASE WHEN action = 'kept' THEN count(*) ELSE 0 END AS rows_after
FROM raw_ticks GROUP BY event_date
"""

LAKE_SERVING_RECONCILIATION = """
WITH compared AS (
    SELECT id, event_time, count(t.id) > 0 AS in_lake, count(s.id) > 0 AS is_served,
        bool_or(t.current_price IS NOT DISTINCT FROM s.price) AS agrees
    FROM raw_ticks t FULL JOIN served_events s USING (id, event_time)
    WHERE id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT CAST(event_time AS DATE) AS event_date, id,
    count(*) FILTER (NOT is_served) AS lake_only,
    count(*) FILTER (NOT in_lake) AS served_only,
    count(*) FILTER (in_lake AND is_served AND agrees) AS matched,
    count(*) FILTER (in_lake AND is_served AND NOT agrees) AS price_differs
FROM compared GROUP BY ALL
"""

SOURCE_LIVENESS = f"""
SELECT kind, source, max(kafka_timestamp) AS last_seen,
    {epoch_seconds(timestamp_literal(DEFAULT_AS_OF))} - {epoch_seconds("max(kafka_timestamp)")} AS silence_sec,
    silence_sec <= 120 AS is_live,
    count(DISTINCT (kafka_partition, kafka_offset)) AS n_records
FROM (
    SELECT *, unnest(['producer', 'partition']) AS kind,
        unnest([producer_id, CAST(kafka_partition AS VARCHAR)]) AS source
    FROM raw_ticks WHERE kafka_timestamp <= {timestamp_literal(DEFAULT_AS_OF)}
)
WHERE source IS NOT NULL GROUP BY kind, source
"""

PRODUCER_CLOCK_SKEW = """
WITH records AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) *,
        CAST(floor(epoch_us(kafka_timestamp) / 1000) - floor(epoch_us(producer_time) / 1000)
            AS BIGINT) AS transit_ms
    FROM raw_ticks WHERE producer_id IS NOT NULL AND producer_time IS NOT NULL
)
SELECT producer_id, CAST(kafka_timestamp AS DATE) AS log_date, count(*) AS n_records,
    count(*) FILTER (transit_ms < 0) AS n_early,
    list_sort(list(transit_ms))[(count(*) + 1) // 2] AS median_transit_ms,
    median_transit_ms < 0 AS runs_ahead
FROM records GROUP BY producer_id, log_date
"""

ASSET_ID_VARIANTS = """
SELECT id,
    first(id) OVER (PARTITION BY lower(trim(id, ' ')) ORDER BY count(*) DESC, id) AS usual_id,
    count(*) AS n_rows, max(kafka_timestamp) AS last_logged
FROM raw_ticks WHERE id IS NOT NULL GROUP BY id
QUALIFY id <> usual_id
"""

DUPLICATE_STORMS = """
SELECT id, event_time, count(*) AS n_rows,
    count(DISTINCT (kafka_partition, kafka_offset)) AS n_records,
    count(DISTINCT event_id) AS n_deliveries, count(DISTINCT producer_id) AS n_producers,
    count(DISTINCT current_price) AS n_prices,
    min(kafka_timestamp) AS first_logged, max(kafka_timestamp) AS last_logged
FROM raw_ticks WHERE id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

WATERMARK_LOSS = f"""
WITH records AS (
    SELECT DISTINCT kafka_partition, kafka_offset, id, event_time,
        {bucket("kafka_timestamp", 30)} AS batch
    FROM raw_ticks
),
fronts AS (
    SELECT *, max(event_time) OVER (
        ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 30 SECOND PRECEDING
    ) AS front
    FROM records
),
graded AS (
    SELECT *, event_time <= front - to_minutes(limit_min) AS is_lost
    FROM (SELECT *, unnest([1, 2, 5, 10, 20, 60]) AS limit_min FROM fronts)
)
SELECT limit_min, CAST(batch AS DATE) AS log_date, count(*) AS n_records,
    count(*) FILTER (is_lost) AS n_lost, count(DISTINCT id) FILTER (is_lost) AS n_assets_hit
FROM graded GROUP BY ALL
"""

TICK_GAPS = """
SELECT id, event_time AS gap_start, lead(event_time) OVER series AS gap_end,
    (epoch_us(lead(event_time) OVER series) - epoch_us(event_time)) / 1e6 AS gap_sec,
    greatest(count(DISTINCT event_id) - 1, 0) AS n_repolls,
    CASE WHEN bool_or(producer_time > event_time + INTERVAL 420 SECOND)
        THEN 'frozen_quote' ELSE 'feed_silent' END AS cause
FROM raw_ticks WHERE id IS NOT NULL AND event_time IS NOT NULL
GROUP BY id, event_time
WINDOW series AS (PARTITION BY id ORDER BY event_time)
QUALIFY gap_sec > 420
"""

# Exact values that the sketches approximate.
EXACT_DELAYS = """
SELECT CASE WHEN grouping(producer_id) = 1 THEN 'all' ELSE 'producer' END AS scope,
    coalesce(producer_id, '') AS producer,
    list_sort(list(
        floor(epoch_us(kafka_timestamp) / 1000) - floor(epoch_us(event_time) / 1000)
    )) AS delays_ms
FROM raw_ticks WHERE event_time IS NOT NULL
GROUP BY ROLLUP (producer_id) HAVING grouping(producer_id) = 1 OR producer_id IS NOT NULL
"""

_DISTINCT_COUNTS = """
    count(*) AS n_rows, count(DISTINCT event_id) AS deliveries,
    count(DISTINCT (id, event_time)) FILTER (id IS NOT NULL AND event_time IS NOT NULL)
        AS observations,
    count(DISTINCT id) AS assets
FROM raw_ticks"""

EXACT_DISTINCT_COUNTS = f"""
SELECT 'hour' AS grain, {bucket("kafka_timestamp", 3600)} AS period_start, {_DISTINCT_COUNTS}
GROUP BY 2
UNION ALL SELECT 'day', {bucket("kafka_timestamp", 86400)}, {_DISTINCT_COUNTS} GROUP BY 2
UNION ALL SELECT 'all', min({bucket("kafka_timestamp", 3600)}), {_DISTINCT_COUNTS}
"""

EXACT_ASSET_ROWS = """
SELECT CAST(kafka_timestamp AS DATE) AS log_date, id, count(*) AS n_rows,
    CAST(sum(count(*)) OVER (PARTITION BY log_date) AS BIGINT) AS day_rows
FROM raw_ticks WHERE id IS NOT NULL GROUP BY log_date, id
"""
