"""DuckDB reference queries for the plans in `ingest`."""

from tickflow.plans.defaults import RESTART_AT
from tickflow.plans.shared_sql import (
    DOCUMENTS,
    TICKS,
    timestamp_literal,
    parse_iso_timestamp,
    json_text,
)
from tickflow.schemas import MESSAGE_FIELDS, NUMBER_FIELDS

_BRONZE = """
bronze AS (
    SELECT * FROM raw_ticks WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1
)"""
_MESSAGE = ", ".join(MESSAGE_FIELDS)
_BEFORE_OR_AFTER_RESTART = (
    f"CASE WHEN kafka_timestamp < {timestamp_literal(RESTART_AT)} THEN 1 ELSE 2 END"
)
_DELIVERY_RANK = """row_number() OVER (
    PARTITION BY event_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset
)"""


def _timely_ticks_cte(backlog_expr: str) -> str:
    """Build the `timely` CTE: ticks with an event ID that pass the earlier backlogs' watermark."""
    return f"""
backlogs AS (SELECT *, {backlog_expr} AS backlog FROM ticks),
timely AS (
    FROM backlogs this
    WHERE event_id IS NOT NULL AND (event_time <= (
        SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 10 MINUTE
        FROM backlogs WHERE backlog < this.backlog
    )) IS NOT TRUE
)"""


PARSED_TICKS = f"WITH {TICKS} SELECT * FROM ticks"

# Deduplication may keep any record of an event, so the next two queries omit the Kafka metadata.
DELIVERED_MESSAGES = f"""
WITH {TICKS}, {_timely_ticks_cte("CAST(kafka_timestamp AS DATE)")}
SELECT DISTINCT {_MESSAGE}, event_date FROM timely
"""

MERGED_BRONZE_MESSAGES = f"""
WITH {TICKS}, {_BRONZE}
SELECT {_MESSAGE}, event_date FROM ticks WHERE event_id IS NOT NULL
UNION
SELECT {_MESSAGE}, event_date FROM bronze ANTI JOIN ticks USING (event_id)
"""

INGEST_RESUME_AFTER_STOP = f"""
WITH {TICKS}, {_timely_ticks_cte(_BEFORE_OR_AFTER_RESTART)}
SELECT event_id, id, event_time, current_price, event_date, backlog
FROM timely
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY backlog) = 1
"""

TOPIC_LAKE_RECONCILIATION = f"""
WITH {TICKS}, {_timely_ticks_cte(_BEFORE_OR_AFTER_RESTART)},
fates AS (
    SELECT *, CASE
        WHEN event_id IS NULL THEN 'without_id'
        WHEN {_DELIVERY_RANK} > 1 THEN 'repeat'
        WHEN event_id IN (SELECT event_id FROM timely) THEN 'landed'
        ELSE 'recovered' END AS fate
    FROM ticks
)
SELECT kafka_partition, CAST(kafka_timestamp AS DATE) AS log_date, count(*) AS n_records,
    count(*) FILTER (fate = 'without_id') AS n_without_id,
    count(*) FILTER (fate = 'repeat') AS n_repeats,
    count(*) FILTER (fate = 'landed') AS n_landed,
    count(*) FILTER (fate = 'recovered') AS n_recovered
FROM fates GROUP BY ALL
"""

LAKE_SCHEMA_EVOLUTION = f"""
WITH {TICKS},
appended AS (
    SELECT event_date, producer_id, current_price,
        {json_text("document", "quote_unit")} AS quote_unit,
        json_type(document, '$.trace') = 'OBJECT' AS is_traced,
        json_array_length(document, '$.trace.hops') AS n_hops
    FROM ticks JOIN documents USING (kafka_timestamp, kafka_partition, kafka_offset)
    ANTI JOIN raw_ticks USING (event_id)
    WHERE event_id IS NOT NULL
    QUALIFY {_DELIVERY_RANK} = 1
)
SELECT event_date, producer_id, quote_unit, count(*) AS n_rows, count(current_price) AS n_priced,
    count(*) FILTER (is_traced) AS n_traced, CAST(coalesce(sum(n_hops), 0) AS BIGINT) AS n_hops
FROM (FROM raw_ticks UNION ALL BY NAME FROM appended)
GROUP BY ALL
"""

LOGGED_PARTITION_TOTALS = """
SELECT kafka_partition, count(*) AS n_records, max(kafka_offset) + 1 AS end_offset
FROM tick_records GROUP BY ALL
"""

BRONZE_MERGE_CHANGES = f"""
WITH {TICKS}, {_BRONZE},
updates AS (
    SELECT * FROM ticks WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC
    ) = 1
)
SELECT u.event_id,
    CASE
        WHEN b.event_id IS NULL THEN 'inserted'
        WHEN {" AND ".join(f"u.{f} IS NOT DISTINCT FROM b.{f}" for f in MESSAGE_FIELDS)}
            THEN 'unchanged'
        ELSE 'updated'
    END AS action,
    b.current_price AS old_price, u.current_price AS new_price,
    CAST(b.event_time AS DATE) AS old_date, u.event_date AS new_date
FROM updates u LEFT JOIN bronze b ON b.event_id = u.event_id
"""

_HAS_BAD_NUMBER = " OR ".join(
    f"json_type(document, '$.{name}') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
    for name in NUMBER_FIELDS
)

MESSAGE_QUARANTINE = f"""
WITH {DOCUMENTS}
SELECT kafka_partition, kafka_offset, kafka_timestamp,
    CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN document IS NULL THEN 'malformed'
        WHEN json_type(document, '$.event_id') IS DISTINCT FROM 'VARCHAR' THEN 'no_event_id'
        WHEN json_type(document, '$.id') IS DISTINCT FROM 'VARCHAR' THEN 'no_asset_id'
        WHEN {parse_iso_timestamp(json_text("document", "event_time"))} IS NULL THEN 'bad_event_time'
        WHEN {json_text("document", "producer_time")} IS NOT NULL
            AND {parse_iso_timestamp(json_text("document", "producer_time"))} IS NULL THEN 'bad_producer_time'
        WHEN {_HAS_BAD_NUMBER} THEN 'bad_number'
    END AS reason,
    coalesce(octet_length(payload), 0) AS payload_bytes
FROM documents WHERE reason IS NOT NULL
"""

MESSAGE_SCHEMA_DRIFT = f"""
WITH {DOCUMENTS},
fields AS (
    SELECT kafka_timestamp, document,
        unnest(list_distinct(json_keys(document) || {list(MESSAGE_FIELDS)})) AS field_name
    FROM documents WHERE document IS NOT NULL
)
SELECT
    CASE WHEN json_type(document, '$.producer_id') = 'VARCHAR'
        THEN {json_text("document", "producer_id")} END AS producer_id,
    field_name,
    CASE coalesce(json_type(document, '/' || field_name), 'ABSENT')
        WHEN 'ABSENT' THEN 'missing' WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        ELSE 'number'
    END AS json_type,
    count(*) AS n_records, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
    field_name IN {MESSAGE_FIELDS} AS is_declared
FROM fields GROUP BY ALL
"""

LOG_OFFSET_GAPS = """
SELECT kafka_partition, kafka_offset + 1 AS first_missing,
    lead(kafka_offset) OVER log - 1 AS last_missing,
    lead(kafka_offset) OVER log - kafka_offset - 1 AS n_missing,
    kafka_timestamp AS logged_before, lead(kafka_timestamp) OVER log AS logged_after
FROM tick_records
WINDOW log AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY n_missing > 0
"""
