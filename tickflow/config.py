"""Default settings and thresholds. Operators accept overrides as arguments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

# Ingestion: micro-batch trigger interval and allowed lateness relative to the max event time.
TRIGGER_INTERVAL = timedelta(seconds=30)
WATERMARK_DELAY = timedelta(minutes=10)

# Analytics: schedule interval and lookback window for reading the lake.
RUN_INTERVAL = timedelta(minutes=2)
LOOKBACK = timedelta(minutes=20)

# Lateness thresholds: observations are fresh up to FRESH_SEC and dropped beyond LATE_SEC.
FRESH_SEC = 420
LATE_SEC = 1020

# Price horizons as (name, lag in rows). The names assume one tick every 30 seconds.
HORIZONS = (("1min", 2), ("5min", 10))
# Window frame size for the moving average and volatility.
WINDOW_FRAME_ROWS = 5

LEADERBOARD_SIZE = 5
UNIVERSE_SIZE = 20

# Deduplication keeps each observation's first delivery by these columns (ascending, nulls last).
DELIVERY_ORDER = ("producer_time", "event_id", "kafka_partition", "kafka_offset")

# First-write-wins ordering for staged rows with the same key: keep the row from the earliest run,
# breaking ties between events in the same run by ascending `VERSION_ORDER`.
VERSION_ORDER = ("producer_time", "event_id", "producer_id", "symbol", "price")
STAGING_ORDER = {
    "events": ("ingestion_time", *VERSION_ORDER),
    "metadata": ("processing_time",),
}

# Alert thresholds as (minimum value, level); values below the first threshold are green.
RED_PARTITION_LAG = 80
PARTITION_LAG_THRESHOLDS = ((RED_PARTITION_LAG, "red"),)
TOTAL_LAG_THRESHOLDS = ((99, "amber"), (100, "red"))

# Monitoring: counter rate window, dashboard time range and regex matching compute containers.
RATE_WINDOW = timedelta(minutes=1)
DASHBOARD_RANGE = timedelta(hours=6)
COMPUTE_CONTAINERS = ".*spark.*"


@dataclass(frozen=True)
class RefreshPolicy:
    """Settings for a single analytics run."""

    lookback: timedelta = LOOKBACK
    fresh_sec: int = FRESH_SEC
    late_sec: int = LATE_SEC
    board_size: int = LEADERBOARD_SIZE
    delivery_order: tuple[str, ...] = DELIVERY_ORDER


DEFAULT_POLICY = RefreshPolicy()
