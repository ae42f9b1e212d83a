"""DuckDB reference queries for the plans in `serving`."""

from tickflow.plans.defaults import DEFAULT_AS_OF, DEFAULT_ASSET, LAKE_START
from tickflow.plans.shared_sql import OBSERVATIONS, bucket, timestamp_literal

_STAGED_ORDER = "producer_time, event_id, producer_id, symbol, price"

_EVENTS = "event_id,event_time,producer_time,producer_id,id,symbol,price,ingestion_time"
_METADATA = (
    "event_id,processing_time,run_id,lateness_sec,ingestion_delay_sec,data_status"
)
_METRICS = "id,event_time,price,price_1min_ago,price_5min_ago,change_1min,change_5min,sma,volatility"
_BOARD = "processing_time,rank,id,symbol,change_5min"

SERVING_STORE_SETUP = f"""
SELECT * FROM (VALUES
    ('events', '{_EVENTS}', 'id,event_time', (SELECT count(*) FROM served_events)),
    ('metadata', '{_METADATA}', 'event_id', (SELECT count(*) FROM served_metadata)),
    ('metrics', '{_METRICS}', 'id,event_time', 0),
    ('latest', 'id,symbol,price,change_1min,change_5min,sma,volatility,event_time', 'id', 0),
    ('gainers', '{_BOARD}', 'processing_time,rank', 0),
    ('losers', '{_BOARD}', 'processing_time,rank', 0),
    ('events_staging', '{_EVENTS}', '', (SELECT count(*) FROM staged_events)),
    ('metadata_staging', '{_METADATA}', '', 0),
    ('metrics_staging', '{_METRICS}', '', 0)
) AS store(table_name, column_names, key_columns, n_rows)
"""

STAGING_VIOLATIONS = """
WITH staged_keys AS (
    SELECT id, event_time, count(*) AS n_rows, count(DISTINCT staged) AS n_versions
    FROM staged_events staged GROUP BY id, event_time
)
SELECT 'null_id' AS violation, * FROM staged_keys WHERE id IS NULL
UNION ALL SELECT 'null_event_time', * FROM staged_keys WHERE event_time IS NULL
UNION ALL SELECT 'duplicate_key', * FROM staged_keys
    WHERE id IS NOT NULL AND event_time IS NOT NULL AND n_rows > 1
UNION ALL SELECT 'already_stored', * FROM staged_keys SEMI JOIN served_events USING (id, event_time)
"""

STAGING_PROMOTE = f"""
SELECT * FROM served_events
UNION ALL
SELECT * FROM staged_events ANTI JOIN served_events USING (id, event_time)
WHERE id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, event_time ORDER BY ingestion_time, {_STAGED_ORDER}) = 1
"""

NEWEST_PROCESSED_VERSION = f"""
SELECT *, count(DISTINCT ingestion_time) OVER (PARTITION BY id, event_time) AS n_runs
FROM staged_events WHERE id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, event_time ORDER BY ingestion_time DESC, {_STAGED_ORDER}
) = 1
"""

SERVING_DATABASE_SYNC = f"""
WITH {OBSERVATIONS},
stored AS (
    SELECT id, event_time, price, false AS is_added FROM served_events
    UNION ALL
    SELECT id, event_time, price, true
    FROM observations ANTI JOIN served_events USING (id, event_time)
)
SELECT id, CAST(event_time AS DATE) AS event_date, count(*) AS n_events,
    count(*) FILTER (is_added) AS n_added, count(*) FILTER (price IS NULL) AS n_unpriced,
    max(event_time) AS last_time, last(price ORDER BY event_time) AS last_price
FROM stored GROUP BY ALL
"""

PRICE_HISTORY = f"""
SELECT event_time, row_number() OVER (ORDER BY event_time) AS point_no, symbol, price
FROM served_events
WHERE id = '{DEFAULT_ASSET}' AND event_time >= {timestamp_literal(LAKE_START)}
    AND event_time < date_trunc('day', {timestamp_literal(DEFAULT_AS_OF)})
"""

PRICE_TREND_PANEL = f"""
SELECT event_time, price, avg(price) OVER frame AS sma,
    list_stddev_samp(list(price) OVER frame) AS volatility
FROM served_events WHERE id = '{DEFAULT_ASSET}'
WINDOW frame AS (ORDER BY event_time ROWS 4 PRECEDING)
"""

SERVING_HEALTH_SUMMARY = """
WITH last_run AS (
    SELECT * FROM served_metadata WHERE run_id = (SELECT max(run_id) FROM served_metadata)
)
SELECT count(*) AS event_count, count(DISTINCT id) AS n_assets,
    max(event_time) AS newest_event_time,
    (SELECT max(run_id) FROM last_run) AS last_run_id,
    (SELECT max(processing_time) FROM last_run) AS last_run_time,
    (SELECT count(*) FROM last_run) AS last_run_records
FROM served_events
"""

INGESTION_RATE = f"""
SELECT {bucket("ingestion_time", 60)} AS minute_start, count(*) AS n_events,
    count(DISTINCT producer_id) AS n_producers
FROM served_events WHERE ingestion_time IS NOT NULL GROUP BY ALL
"""

EVENT_VOLUME = f"""
SELECT *, CAST(sum(n_events) OVER (ORDER BY bucket_start) AS BIGINT) AS running_total
FROM (
    SELECT {bucket("event_time", 300)} AS bucket_start, count(*) AS n_events,
        count(DISTINCT id) AS n_assets
    FROM served_events GROUP BY ALL
)
"""

RUN_LATENCY = """
SELECT processing_time, count(*) AS n_events, count(ingestion_delay_sec) AS n_timed,
    avg(ingestion_delay_sec) AS avg_delay_sec, max(ingestion_delay_sec) AS max_delay_sec
FROM served_metadata WHERE processing_time IS NOT NULL GROUP BY ALL
"""

FRESHNESS_BREAKDOWN = """
SELECT data_status, count(*) AS n_events, count(*) / sum(count(*)) OVER () AS share,
    max(lateness_sec) AS max_lateness_sec
FROM served_metadata GROUP BY data_status
"""

PRODUCER_FRESHNESS = """
SELECT producer_id, CAST(event_time AS DATE) AS event_date, count(*) AS n_events,
    count(*) - count(m.event_id) AS n_unmatched,
    count(*) FILTER (data_status = 'fresh') AS n_fresh,
    count(*) FILTER (data_status = 'late') AS n_late,
    avg(ingestion_delay_sec) AS avg_delay_sec,
    list_sort(list(ingestion_delay_sec))[(95 * count(ingestion_delay_sec) + 99) // 100]
        AS p95_delay_sec
FROM served_events e LEFT JOIN served_metadata m ON m.event_id = e.event_id
GROUP BY 1, 2
"""
