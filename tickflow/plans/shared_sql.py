"""Common table expressions shared by the DuckDB reference queries.

The queries favor simplicity over scalability so that they serve as an independent check of the
Spark code. They expect the tables to be registered as views and the session time zone to be UTC.
"""

from __future__ import annotations

from datetime import datetime

from tickflow.schemas import MESSAGE_FIELDS, NUMBER_FIELDS

DELIVERY_ORDER = "producer_time, event_id, kafka_partition, kafka_offset"
METRIC_COLUMNS = (
    "id, event_time, price, price_1min_ago, price_5min_ago, "
    "change_1min, change_5min, sma, volatility"
)


def timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMPTZ '{timestamp.isoformat()}'"


def epoch_seconds(time_expr: str) -> str:
    """Build SQL for epoch seconds, offset so integer division floors pre-epoch timestamps too."""
    return f"((epoch_us({time_expr}) + {10**17}) // 1000000 - {10**11})"


def bucket(time_expr: str, seconds: int) -> str:
    return f"to_timestamp(floor({epoch_seconds(time_expr)} / {seconds}) * {seconds})"


def json_text(document: str, field: str) -> str:
    return f"json_extract_string({document}, '$.{field}')"


def json_number(document: str, field: str) -> str:
    return (
        f"CASE WHEN json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST({json_text(document, field)} AS DOUBLE) END"
    )


def parse_iso_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
    is_well_formed = f"regexp_full_match({text}, '{pattern}')"
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({text} AS TIMESTAMPTZ) END"


def _rounded_change(base_price: str) -> str:
    """Build SQL for percent change, rounded via its decimal string so that 1.005 becomes 1.01."""
    change = f"(price - {base_price}) / nullif({base_price}, 0) * 100"
    rounded = f"round(TRY_CAST(CAST({change} AS VARCHAR) AS DECIMAL(38, 20)), 2)"
    return f"coalesce(CAST({rounded} AS DOUBLE), {change})"


def indicators_cte(source: str, partition_by: str = "id") -> str:
    """Build the `enriched` CTE, which adds indicators to `source` per `partition_by` group."""
    return f"""
enriched AS (
    SELECT *,
        {_rounded_change("price_1min_ago")} AS change_1min,
        {_rounded_change("price_5min_ago")} AS change_5min,
        CASE WHEN isfinite(sma) THEN list_stddev_samp(list_filter(prices, lambda p: isfinite(p)))
            WHEN n_prices > 1 THEN 'NaN' END AS volatility
    FROM (
        SELECT *,
            lag(price, 2) OVER series AS price_1min_ago,
            lag(price, 10) OVER series AS price_5min_ago,
            avg(price) OVER (series ROWS 4 PRECEDING) AS sma,
            count(price) OVER (series ROWS 4 PRECEDING) AS n_prices,
            list(price) OVER (series ROWS 4 PRECEDING) AS prices,
            lead(event_time) OVER series IS NULL AS is_latest
        FROM {source}
        WINDOW series AS (PARTITION BY {partition_by} ORDER BY event_time)
    )
)"""


def runs(start: datetime, end: datetime, as_logged: bool) -> str:
    """Build the `runs` (two-minute schedule) and `kept` (observations retained per run) CTEs."""
    return f"""
runs AS (
    SELECT unnest(generate_series({timestamp_literal(start)}, {timestamp_literal(end)}, INTERVAL 2 MINUTE))
        AS processing_time
),
kept AS (
    SELECT *,
        current_price AS price,
        {epoch_seconds("processing_time")} - {epoch_seconds("event_time")} AS lateness_sec,
        {epoch_seconds("processing_time")} - {epoch_seconds("producer_time")}
            AS ingestion_delay_sec,
        CASE WHEN lateness_sec <= 420 THEN 'fresh' ELSE 'late' END AS data_status
    FROM runs JOIN raw_ticks
        ON event_time >= processing_time - INTERVAL 1020 SECOND
        {"AND kafka_timestamp <= processing_time" if as_logged else ""}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY processing_time, id, event_time ORDER BY {DELIVERY_ORDER}
    ) = 1
)"""


BOARDS = """
boards AS (
    SELECT board, processing_time,
        CAST(row_number() OVER (
            PARTITION BY board, processing_time
            ORDER BY CASE board WHEN 'gainers' THEN change_5min END DESC, change_5min, id
        ) AS INTEGER) AS rank,
        id, symbol, change_5min
    FROM (
        SELECT *, unnest(['gainers', 'losers']) AS board
        FROM enriched WHERE is_latest AND change_5min IS NOT NULL
    )
    QUALIFY rank <= 5
)"""

OBSERVATIONS = f"""
observations AS (
    SELECT *, current_price AS price
    FROM raw_ticks
    WHERE id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, event_time ORDER BY {DELIVERY_ORDER}) = 1
)"""

PRICES = f"""{OBSERVATIONS},
prices AS (SELECT * FROM observations WHERE price > 0 AND isfinite(price))"""

RETURNS = f"""{PRICES},
closes AS (
    SELECT id, {bucket("event_time", 60)} AS minute_start, price, market_cap
    FROM prices
    QUALIFY row_number() OVER (PARTITION BY id, minute_start ORDER BY event_time DESC) = 1
),
returns AS (
    SELECT this.id, this.minute_start, this.price / earlier.price - 1 AS ret, earlier.market_cap
    FROM closes this JOIN closes earlier
        ON earlier.id = this.id AND earlier.minute_start = this.minute_start - INTERVAL 1 MINUTE
)"""

READINGS = """
readings AS (
    SELECT metric,
        array_to_string(list_transform(
            list_sort(list_filter(map_entries(labels), lambda pair: pair.value IS NOT NULL)),
            lambda pair: pair.key || '=' || pair.value
        ), ',') AS series,
        labels['name'] AS container,
        labels['topic'] AS topic,
        labels['partition'] AS partition_id,
        ts,
        max(value) AS value
    FROM metric_samples
    WHERE NOT isnan(value)
    GROUP BY ALL
)"""

DOCUMENTS = """
documents AS (
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS document
    FROM (SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS parsed FROM tick_records)
)"""


def _message_field(name: str) -> str:
    if name in NUMBER_FIELDS:
        return json_number("document", name)
    text = json_text("document", name)
    return (
        parse_iso_timestamp(text) if name in ("event_time", "producer_time") else text
    )


TICKS = f"""{DOCUMENTS},
ticks AS (
    SELECT {", ".join(f"{_message_field(name)} AS {name}" for name in MESSAGE_FIELDS)},
        kafka_timestamp, kafka_partition, kafka_offset, CAST(event_time AS DATE) AS event_date
    FROM documents
)"""
