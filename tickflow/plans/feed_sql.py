"""DuckDB reference queries for the plans in `feed`."""

from tickflow.plans.defaults import POLLS_END
from tickflow.plans.shared_sql import (
    BOARDS,
    indicators_cte,
    timestamp_literal,
    parse_iso_timestamp,
    json_number,
    json_text,
)
from tickflow.schemas import NUMBER_FIELDS

_QUOTES = f"""
polls AS (SELECT DISTINCT ON (poll_id) * FROM poll_responses),
answers AS (
    SELECT * FROM (SELECT *, TRY_CAST(body AS JSON) AS answer FROM polls WHERE status_code = 200)
    WHERE json_type(answer) = 'ARRAY'
),
elements AS (
    SELECT poll_id, producer_id, fetched_at, requested_ids,
        unnest(json_extract(answer, '$[*]')) AS element,
        unnest(range(CAST(json_array_length(answer) AS BIGINT))) AS position
    FROM answers
),
quotes AS (
    SELECT *,
        {json_text("element", "id")} AS id,
        {json_text("element", "symbol")} AS symbol,
        {", ".join(f"{json_number('element', name)} AS {name}" for name in NUMBER_FIELDS)},
        {json_text("element", "last_updated")} AS last_updated
    FROM elements WHERE json_type(element) = 'OBJECT'
)"""

PUBLISHED_MESSAGES_WITHOUT_IDS = f"""
WITH {_QUOTES}
SELECT last_updated AS event_time,
    replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS producer_time,
    producer_id, id, symbol, {", ".join(NUMBER_FIELDS)}, last_updated
FROM quotes
"""

POLLS_TO_LEADERBOARD = f"""
WITH {_QUOTES},
kept AS (
    SELECT {timestamp_literal(POLLS_END)} AS processing_time,
        id, symbol, current_price AS price, {parse_iso_timestamp("last_updated")} AS event_time
    FROM quotes
    WHERE id IS NOT NULL AND event_time >= processing_time - INTERVAL 1020 SECOND
    QUALIFY row_number() OVER (PARTITION BY id, event_time ORDER BY fetched_at, price, symbol) = 1
),
{indicators_cte("kept")},
{BOARDS}
SELECT * FROM boards
"""

WATCHLIST_TOP_QUOTES = f"""
WITH {_QUOTES},
watched AS (
    SELECT * FROM quotes WHERE list_contains(requested_ids, id)
    QUALIFY row_number() OVER (PARTITION BY poll_id, id ORDER BY position) = 1
)
SELECT poll_id,
    CAST(row_number() OVER (PARTITION BY poll_id ORDER BY market_cap DESC, id) AS INTEGER) AS rank,
    id, symbol, current_price, market_cap
FROM watched QUALIFY rank <= 20
"""

WATCHLIST_COVERAGE = f"""
WITH {_QUOTES},
requests AS (SELECT DISTINCT poll_id, producer_id, unnest(requested_ids) AS id FROM answers),
replies AS (SELECT DISTINCT poll_id, id, fetched_at FROM quotes)
SELECT producer_id, id, count(*) AS n_requested, count(fetched_at) AS n_answered,
    max(fetched_at) AS last_answered
FROM requests LEFT JOIN replies USING (poll_id, id)
WHERE id IS NOT NULL
GROUP BY ALL
"""

POLL_FAILURE_STREAKS = """
WITH polls AS (SELECT DISTINCT poll_id, producer_id, fetched_at, status_code FROM poll_responses),
ordered AS (
    SELECT *,
        count(*) FILTER (status_code = 200) OVER by_time AS successes,
        lead(fetched_at) OVER by_time AS next_at
    FROM polls WINDOW by_time AS (PARTITION BY producer_id ORDER BY fetched_at, poll_id)
)
SELECT first(poll_id ORDER BY fetched_at, poll_id) AS first_poll_id, producer_id,
    min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at,
    count(*) AS n_failed, count(*) FILTER (status_code = 429) AS n_rate_limited,
    last(next_at ORDER BY fetched_at, poll_id) AS recovered_at
FROM ordered WHERE status_code IS DISTINCT FROM 200
GROUP BY producer_id, successes
"""
