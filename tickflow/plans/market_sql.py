"""DuckDB reference queries for the plans in `market`."""

from tickflow.plans.defaults import DEFAULT_ASSET
from tickflow.plans.shared_sql import OBSERVATIONS, RETURNS, bucket

MINUTE_RETURNS = f"WITH {RETURNS} SELECT id, minute_start, ret FROM returns"

MARKET_CAP_SHARE = f"""
WITH {OBSERVATIONS},
caps AS (
    SELECT {bucket("event_time", 3600)} AS hour_start, id,
        arg_max(market_cap, event_time) AS market_cap
    FROM observations WHERE market_cap > 0 AND isfinite(market_cap) GROUP BY ALL
),
ranked AS (
    SELECT *, market_cap / sum(market_cap) OVER (PARTITION BY hour_start) AS share,
        CAST(row_number() OVER (
            PARTITION BY hour_start ORDER BY market_cap DESC, id
        ) AS INTEGER) AS rank
    FROM caps
)
SELECT this.*, earlier.rank - this.rank AS rank_change
FROM ranked this LEFT JOIN ranked earlier
    ON earlier.id = this.id AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
"""

MARKET_INDEX = f"""
WITH {RETURNS}
SELECT *, 100 * product(growth) OVER (ORDER BY minute_start) AS index_level
FROM (
    SELECT minute_start, count(*) AS n_assets, count(*) FILTER (ret > 0) AS n_up,
        count(*) FILTER (ret < 0) AS n_down, 1 + sum(ret * market_cap) / sum(market_cap) AS growth
    FROM returns WHERE abs(ret) <= 0.1 AND market_cap > 0 AND isfinite(market_cap)
    GROUP BY minute_start
)
"""

MARKET_BETA = f"""
WITH {RETURNS}
SELECT a.id, count(*) AS n_minutes,
    CASE WHEN count(DISTINCT m.ret) > 1 THEN regr_slope(a.ret, m.ret) END AS beta,
    CASE WHEN count(DISTINCT m.ret) > 1 AND count(DISTINCT a.ret) > 1
        THEN pow(corr(a.ret, m.ret), 2) END AS r_squared
FROM returns a JOIN returns m USING (minute_start)
WHERE m.id = '{DEFAULT_ASSET}' AND a.id <> m.id AND abs(a.ret) <= 0.1 AND abs(m.ret) <= 0.1
GROUP BY a.id HAVING count(*) >= 10
"""

_PAIRED_RETURNS = f"""{RETURNS},
lists AS (SELECT DISTINCT producer_id, id FROM raw_ticks),
pairs AS (
    SELECT DISTINCT a.id AS id_a, b.id AS id_b
    FROM lists a JOIN lists b ON a.producer_id = b.producer_id AND a.id < b.id
),
paired AS (
    SELECT id_a, id_b, a.ret AS ret_a, b.ret AS ret_b
    FROM pairs JOIN returns a ON a.id = id_a
    JOIN returns b ON b.id = id_b AND b.minute_start = a.minute_start
)"""

RETURN_CORRELATIONS = f"""
WITH {_PAIRED_RETURNS}
SELECT id_a, id_b, count(*) AS n_minutes,
    CASE WHEN count(DISTINCT ret_a) > 1 AND count(DISTINCT ret_b) > 1
        THEN corr(ret_a, ret_b) END AS correlation
FROM paired WHERE abs(ret_a) <= 0.1 AND abs(ret_b) <= 0.1
GROUP BY id_a, id_b HAVING count(*) >= 10
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {_PAIRED_RETURNS},
links AS MATERIALIZED (
    SELECT unnest([id_a, id_b]) AS id, unnest([id_b, id_a]) AS peer
    FROM (
        SELECT id_a, id_b FROM paired WHERE ret_a <> 0 AND ret_b <> 0 GROUP BY id_a, id_b
        HAVING count(*) >= 10 AND 5 * count(*) FILTER (sign(ret_a) = sign(ret_b)) >= 4 * count(*)
    )
),
reached AS (
    SELECT DISTINCT id, id AS member FROM prices
    UNION
    SELECT reached.id, links.peer FROM reached JOIN links ON links.id = reached.member
)
SELECT id, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
FROM reached GROUP BY id
"""


def _holdout_query(time_col: str) -> str:
    return f"""
SELECT * FROM examples
QUALIFY dense_rank() OVER (ORDER BY {time_col})
    > (SELECT count(DISTINCT {time_col}) * 7 // 10 FROM examples)
"""


# Model output columns that don't depend on the fitted parameters.
HELD_OUT_MOVES = f"""
WITH {RETURNS},
examples AS (
    SELECT this.id, this.minute_start, later.ret > 0 AS went_up
    FROM returns this JOIN returns later
        ON later.id = this.id AND later.minute_start = this.minute_start + INTERVAL 1 MINUTE
    WHERE later.ret <> 0
)
{_holdout_query("minute_start")}
"""

HELD_OUT_VOLATILITIES = f"""
WITH {RETURNS},
buckets AS (
    SELECT id, {bucket("minute_start", 600)} AS bucket_start, sqrt(avg(ret * ret)) AS vol
    FROM returns GROUP BY ALL HAVING count(*) >= 5
),
examples AS (
    SELECT this.id, this.bucket_start, this.vol AS current_vol, later.vol AS next_vol
    FROM buckets this JOIN buckets later
        ON later.id = this.id AND later.bucket_start = this.bucket_start + INTERVAL 10 MINUTE
)
{_holdout_query("bucket_start")}
"""

ASSET_PROFILES = f"""
WITH {OBSERVATIONS},
steps AS (
    SELECT *, lag(price) OVER (PARTITION BY id ORDER BY event_time) AS previous
    FROM observations
    WHERE price > 0 AND market_cap > 0 AND total_volume > 0
        AND isfinite(price) AND isfinite(market_cap) AND isfinite(total_volume)
)
SELECT id, avg(log10(market_cap)) AS log_cap, avg(log10(total_volume)) AS log_volume,
    avg(abs(price - previous) / previous * 100) AS move_pct
FROM steps GROUP BY id HAVING count(*) >= 10
"""
