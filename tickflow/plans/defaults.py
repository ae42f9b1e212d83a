"""Default timestamps and asset ID used by the plans."""

from __future__ import annotations

from datetime import UTC, datetime

# Start of the exported lake's data, and the time of the export.
LAKE_START = datetime(2025, 3, 1, tzinfo=UTC)
DEFAULT_AS_OF = datetime(2025, 3, 4, 0, 8, tzinfo=UTC)

# When ingestion of the exported topic is stopped and restarted, and when polling ends.
RESTART_AT = datetime(2025, 3, 6, tzinfo=UTC)
POLLS_END = datetime(2025, 3, 7, 0, 8, tzinfo=UTC)

# The asset on every producer's watchlist.
DEFAULT_ASSET = "zorvane"
