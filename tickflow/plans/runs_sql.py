"""DuckDB reference queries for the plans in `runs`."""

from tickflow.config import RUN_INTERVAL
from tickflow.plans.defaults import DEFAULT_AS_OF, LAKE_START
from tickflow.plans.shared_sql import (
    BOARDS,
    METRIC_COLUMNS,
    OBSERVATIONS,
    indicators_cte,
    timestamp_literal,
    runs,
    epoch_seconds,
)

_INDICATORS_BY_RUN = indicators_cte("kept", "processing_time, id")
_ONE_RUN = f"{runs(DEFAULT_AS_OF, DEFAULT_AS_OF, as_logged=False)}, {_INDICATORS_BY_RUN}, {BOARDS}"
_ALL_RUNS = f"{runs(LAKE_START, DEFAULT_AS_OF, as_logged=True)}, {_INDICATORS_BY_RUN}"

TOP_MOVERS = f"WITH {_ONE_RUN} SELECT * FROM boards"

RECENT_TICKS_ENRICHED = f"""
WITH {_ONE_RUN}
SELECT id, event_time, event_id, symbol, price, lateness_sec, ingestion_delay_sec, data_status,
    price_1min_ago, price_5min_ago, change_1min, change_5min, sma, volatility, is_latest
FROM enriched
"""

ANALYTICS_REFRESH = f"WITH {_ONE_RUN} SELECT {METRIC_COLUMNS} FROM enriched"

REFRESH_EVENT_HISTORY = f"""
WITH {_ONE_RUN}
SELECT * FROM served_events
UNION ALL
SELECT event_id, event_time, producer_time, producer_id, id, symbol, price, processing_time
FROM kept ANTI JOIN served_events USING (id, event_time)
"""

REFRESH_EVENT_METADATA = f"""
WITH {_ONE_RUN}
SELECT * FROM served_metadata
UNION ALL
SELECT event_id, processing_time, {epoch_seconds("processing_time")},
    lateness_sec, ingestion_delay_sec, data_status
FROM kept ANTI JOIN served_metadata USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time, id) = 1
"""

REFRESH_LATEST_SNAPSHOT = f"""
WITH {runs(DEFAULT_AS_OF - RUN_INTERVAL, DEFAULT_AS_OF, as_logged=True)}, {_INDICATORS_BY_RUN}
SELECT id, symbol, price, change_1min, change_5min, sma, volatility, event_time
FROM enriched
WHERE is_latest AND processing_time = (
    SELECT max(processing_time) FROM runs JOIN raw_ticks
        ON kafka_timestamp <= processing_time AND event_time >= processing_time - INTERVAL 20 MINUTE
)
"""

REFRESH_TOP_MOVERS = f"""
WITH {runs(DEFAULT_AS_OF - 2 * RUN_INTERVAL, DEFAULT_AS_OF, as_logged=True)}, {_INDICATORS_BY_RUN}, {BOARDS}
SELECT *, processing_time = max(processing_time) OVER (PARTITION BY board) AS is_current FROM boards
"""

_SNAPSHOT_AND_BOARD_COUNTS = """
UNION ALL SELECT 'metrics', count(*) FROM kept
UNION ALL SELECT 'latest', count(DISTINCT id) FROM kept
UNION ALL SELECT 'gainers', count(*) FROM boards WHERE board = 'gainers'
UNION ALL SELECT 'losers', count(*) FROM boards WHERE board = 'losers'
"""

REFRESH_STAGE_COUNTS = f"""
WITH {_ONE_RUN},
lookback AS (
    SELECT id, event_time FROM raw_ticks WHERE event_time >= {timestamp_literal(DEFAULT_AS_OF)} - INTERVAL 20 MINUTE
)
SELECT 'read' AS stage, count(*) AS n_rows FROM lookback
UNION ALL SELECT 'dedup', count(*) FROM (SELECT DISTINCT * FROM lookback WHERE id IS NOT NULL)
UNION ALL SELECT unnest(['filter', 'events', 'metadata']), (SELECT count(*) FROM kept)
{_SNAPSHOT_AND_BOARD_COUNTS}
"""

REFRESH_RETRY_AFTER_FAILURE = f"""
WITH {_ONE_RUN}
SELECT 'events' AS table_name, count(*) AS n_rows
FROM (SELECT id, event_time FROM served_events UNION SELECT id, event_time FROM kept)
UNION ALL SELECT 'metadata', count(event_id)
FROM (SELECT event_id FROM served_metadata UNION SELECT event_id FROM kept)
{_SNAPSHOT_AND_BOARD_COUNTS}
"""

SCHEDULED_REFRESH_RUNS = f"""
WITH {runs(DEFAULT_AS_OF - 3 * RUN_INTERVAL, DEFAULT_AS_OF + RUN_INTERVAL, as_logged=True)},
done AS (
    SELECT DISTINCT processing_time, 'done' AS status FROM runs JOIN raw_ticks
        ON kafka_timestamp BETWEEN processing_time - INTERVAL 120 SECOND AND processing_time
    WHERE producer_id IS NOT NULL
),
used AS (SELECT * FROM kept JOIN done USING (processing_time)),
assets AS (SELECT processing_time, count(DISTINCT id) AS n FROM used GROUP BY ALL),
added AS (
    SELECT processing_time, count(*) AS n FROM (
        SELECT min(processing_time) AS processing_time
        FROM used ANTI JOIN served_events USING (id, event_time) GROUP BY id, event_time
    ) GROUP BY ALL
)
SELECT processing_time, coalesce(status, 'skipped') AS status,
    coalesce(added.n, 0) AS events_added,
    CAST(sum(coalesce(added.n, 0)) OVER (ORDER BY processing_time) AS BIGINT)
        + (SELECT count(*) FROM served_events) AS events_total,
    coalesce(assets.n, 0) AS n_assets
FROM runs
LEFT JOIN done USING (processing_time)
LEFT JOIN added USING (processing_time)
LEFT JOIN assets USING (processing_time)
"""

INDICATOR_BACKFILL = f"""
WITH {OBSERVATIONS}, {indicators_cte("observations")} SELECT {METRIC_COLUMNS}, is_latest FROM enriched
"""

SCHEDULE_REPLAY_METRICS = f"""
WITH {_ALL_RUNS}
SELECT {METRIC_COLUMNS}, processing_time FROM enriched
QUALIFY row_number() OVER (PARTITION BY id, event_time ORDER BY processing_time) = 1
"""

LEADERBOARD_HISTORY = f"""
WITH {_ALL_RUNS}, {BOARDS},
entries AS (
    SELECT *,
        lag(processing_time) OVER (PARTITION BY board, id ORDER BY processing_time)
            IS DISTINCT FROM processing_time - INTERVAL 2 MINUTE AS enters
    FROM boards
)
SELECT processing_time, board, rank, id, change_5min,
    CAST(1 + (epoch(processing_time) - max(epoch(processing_time)) FILTER (enters) OVER (
        PARTITION BY board, id ORDER BY processing_time
    )) / 120 AS INTEGER) AS streak
FROM entries
"""

LAKE_FRESHNESS_AUDIT = f"""
SELECT *,
    {epoch_seconds("processing_time")} - {epoch_seconds("event_time")} AS lateness_sec,
    CASE WHEN lateness_sec <= 420 THEN 'fresh' WHEN lateness_sec <= 1020 THEN 'late'
        ELSE 'too_late' END AS data_status
FROM (
    SELECT id, event_time,
        to_timestamp(ceil(epoch_us(min(kafka_timestamp)) / 120e6) * 120) AS processing_time
    FROM raw_ticks WHERE id IS NOT NULL AND event_time IS NOT NULL GROUP BY id, event_time
)
"""

STORED_TREND_PANELS = f"""
WITH {runs(DEFAULT_AS_OF - 2 * RUN_INTERVAL, DEFAULT_AS_OF, as_logged=True)}, {_INDICATORS_BY_RUN}
SELECT id, event_time, row_number() OVER (PARTITION BY id ORDER BY event_time) AS point_no,
    price, sma, volatility
FROM (
    FROM enriched
    QUALIFY row_number() OVER (PARTITION BY id, event_time ORDER BY processing_time) = 1
)
"""

MISSED_RUNS = f"""
WITH gaps AS (
    SELECT last_run, lead(last_run) OVER (ORDER BY last_run) AS next_run,
        {epoch_seconds(f"coalesce(next_run, {timestamp_literal(DEFAULT_AS_OF)})")} - {epoch_seconds("last_run")}
            AS gap_sec
    FROM (SELECT DISTINCT processing_time AS last_run FROM served_metadata)
    WHERE last_run <= {timestamp_literal(DEFAULT_AS_OF)}
)
SELECT last_run, next_run, (gap_sec - 60) // 120 AS n_missed,
    greatest(gap_sec - 1020, 0) AS unserved_sec
FROM gaps WHERE n_missed > 0
"""

EVENT_HISTORY_REPAIR = f"""
WITH {runs(LAKE_START, DEFAULT_AS_OF, as_logged=True)}
SELECT * FROM served_events
UNION ALL
SELECT event_id, event_time, producer_time, producer_id, id, symbol, price, processing_time
FROM kept ANTI JOIN served_events USING (id, event_time)
QUALIFY row_number() OVER (PARTITION BY id, event_time ORDER BY processing_time) = 1
"""
