"""DuckDB reference queries for the plans in `prices`."""

from tickflow.plans.shared_sql import OBSERVATIONS, PRICES, bucket, epoch_seconds

CLOCK_BASED_CHANGES = f"""
WITH {PRICES},
bases AS (
    SELECT p.id, p.event_time, p.horizon, b.event_time AS base_time,
        (p.price - b.price) / b.price * 100 AS change
    FROM (SELECT id, event_time, price, unnest([60, 300]) AS horizon FROM prices) p
    ASOF JOIN prices b ON b.id = p.id AND p.event_time - to_seconds(p.horizon) >= b.event_time
    WHERE b.event_time >= p.event_time - INTERVAL 1020 SECOND
)
SELECT id, event_time, price,
    one.base_time AS base_time_1min, one.change AS change_1min,
    five.base_time AS base_time_5min, five.change AS change_5min
FROM prices
LEFT JOIN (FROM bases WHERE horizon = 60) one USING (id, event_time)
LEFT JOIN (FROM bases WHERE horizon = 300) five USING (id, event_time)
"""

PRICE_CANDLES = f"""
WITH {PRICES}
SELECT id, width_min,
    to_timestamp(floor({epoch_seconds("event_time")} / (60 * width_min)) * 60 * width_min)
        AS bucket_start,
    arg_min(price, event_time) AS open_price, max(price) AS high_price, min(price) AS low_price,
    arg_max(price, event_time) AS close_price, avg(price) AS avg_price, count(*) AS n_ticks
FROM (SELECT *, unnest([5, 60, 1440]) AS width_min FROM prices) GROUP BY ALL
"""

PRICE_GRID_FILL = f"""
WITH {PRICES},
reach AS (
    SELECT id, event_time, price, unnest(generate_series(
        {bucket("event_time", 30)}, event_time + INTERVAL 420 SECOND, INTERVAL 30 SECOND
    )) AS grid_time
    FROM prices
)
SELECT id, grid_time, price, event_time, event_time <= grid_time - INTERVAL 30 SECOND AS is_carried
FROM reach WHERE grid_time >= event_time
QUALIFY row_number() OVER (PARTITION BY id, grid_time ORDER BY event_time DESC) = 1
"""

SMA_CROSSOVERS = f"""
WITH {PRICES},
sided AS (
    SELECT id, event_time, price,
        avg(price) OVER (PARTITION BY id ORDER BY event_time ROWS 4 PRECEDING) AS sma,
        CASE WHEN price > sma THEN 'up' ELSE 'down' END AS direction
    FROM prices QUALIFY abs(price - sma) > sma * 1e-9
),
crossings AS (
    SELECT * FROM sided
    QUALIFY direction <> lag(direction) OVER (PARTITION BY id ORDER BY event_time)
)
SELECT *, lag(event_time) OVER (PARTITION BY id ORDER BY event_time) AS previous_cross
FROM crossings
"""

MAX_DRAWDOWN = f"""
WITH {PRICES},
falls AS (
    SELECT id, event_time AS trough_time, price AS trough_price,
        max(price) OVER (PARTITION BY id ORDER BY event_time) AS peak_price,
        (peak_price - price) / peak_price * 100 AS drawdown_pct
    FROM prices
),
deepest AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY drawdown_pct DESC, trough_time) = 1
)
SELECT id, drawdown_pct, min(event_time) FILTER (price = peak_price) AS peak_time,
    peak_price, trough_time, trough_price,
    min(event_time) FILTER (event_time > trough_time AND price >= peak_price) AS recovered_at
FROM deepest JOIN prices USING (id) GROUP BY ALL
"""

ROLLING_DAY_RANGE = f"""
WITH {PRICES}
SELECT id, event_time, price, max(price) OVER last_day AS seen_high,
    min(price) OVER last_day AS seen_low, count(*) OVER last_day AS n_ticks,
    seen_high > high_24h AS above_quoted, seen_low < low_24h AS below_quoted
FROM prices
WINDOW last_day AS (PARTITION BY id ORDER BY epoch_us(event_time) RANGE 86400000000 PRECEDING)
"""

PRICE_EMA = f"""
WITH RECURSIVE {PRICES},
numbered AS MATERIALIZED (
    SELECT id, event_time, price, row_number() OVER (PARTITION BY id ORDER BY event_time) AS number
    FROM prices
),
averages AS (
    SELECT *, price AS ema_fast, price AS ema_slow FROM numbered WHERE number = 1
    UNION ALL
    SELECT n.*,
        2 / 6 * n.price + (1 - 2 / 6) * ema_fast,
        2 / 121 * n.price + (1 - 2 / 121) * ema_slow
    FROM averages a JOIN numbered n ON n.id = a.id AND n.number = a.number + 1
)
SELECT id, event_time, price, ema_fast, ema_slow FROM averages
"""

PRICE_SPIKES = f"""
WITH {OBSERVATIONS},
numbered AS (
    SELECT id, event_time, price, row_number() OVER (PARTITION BY id ORDER BY event_time) AS number
    FROM observations WHERE isfinite(price)
)
SELECT p.id, p.event_time, p.price, median(b.price) AS median_price,
    (p.price - median_price) / median_price * 100 AS deviation_pct
FROM (SELECT *, unnest(range(1, 11)) AS steps FROM numbered) p
JOIN numbered b ON b.id = p.id AND b.number = p.number - p.steps
WHERE b.event_time >= p.event_time - INTERVAL 1020 SECOND
GROUP BY p.id, p.event_time, p.price
HAVING count(*) >= 5 AND median_price > 0 AND abs(deviation_pct) > 10
"""

SYMBOL_HISTORY = f"""
WITH {OBSERVATIONS},
changes AS (
    SELECT id, event_time, symbol,
        symbol IS DISTINCT FROM lag(symbol) OVER (PARTITION BY id ORDER BY event_time) AS is_change
    FROM observations WHERE symbol IS NOT NULL
),
versions AS (
    SELECT *, CAST(count(*) FILTER (is_change) OVER (
        PARTITION BY id ORDER BY event_time
    ) AS INTEGER) AS version
    FROM changes
)
SELECT id, version, symbol, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
    count(*) AS n_observations
FROM versions GROUP BY id, version, symbol
"""

TREND_STRATEGY_BACKTEST = f"""
WITH {PRICES},
signals AS (
    SELECT id, event_time, price, avg(price) OVER (series ROWS 4 PRECEDING) AS sma,
        price - sma > sma * 1e-9 AS is_above
    FROM prices WINDOW series AS (PARTITION BY id ORDER BY event_time)
),
positions AS (
    SELECT *, lag(is_above, 1, false) OVER series AND lead(price) OVER series IS NOT NULL AS is_held
    FROM signals WINDOW series AS (PARTITION BY id ORDER BY event_time)
),
orders AS (
    FROM positions
    QUALIFY is_held != lag(is_held, 1, false) OVER (PARTITION BY id ORDER BY event_time)
),
trades AS (
    SELECT id, price AS bought, lead(price) OVER series AS sold,
        epoch_us(lead(event_time) OVER series) - epoch_us(event_time) AS held_for
    FROM orders WINDOW series AS (PARTITION BY id ORDER BY event_time)
    QUALIFY is_held
),
holdings AS (
    SELECT id, arg_max(price, event_time) / arg_min(price, event_time) AS hold_growth
    FROM prices GROUP BY id
)
SELECT id, count(sold) AS n_trades, count(*) FILTER (sold > bought) AS n_wins,
    coalesce(product(sold / bought), 1) AS strategy_growth, hold_growth,
    coalesce(sum(held_for), 0) / 1e6 AS invested_sec
FROM holdings LEFT JOIN trades USING (id)
GROUP BY id, hold_growth
"""
