"""DuckDB batch queries that give the expected results of the streaming jobs in tests."""

from fundlake.market.expected_sql import FEED
from fundlake.valuation.expected_sql import LINES

STREAM_FEED_LANDING = (
    "SELECT DISTINCT *, published_at::DATE AS published_date FROM price_feed"
)

STREAM_LATEST_PRICE = f"""
WITH {FEED}
SELECT instrument_id, price_date, close_price, currency, published_at, feed_id FROM valid_feed
QUALIFY row_number() OVER (
    PARTITION BY instrument_id ORDER BY price_date DESC, published_at DESC, feed_id DESC) = 1
"""

STREAM_FEED_WINDOWS = """
WITH halves AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 30 MINUTE, published_at) AS half FROM price_feed
),
placed AS (SELECT *, unnest([half, half - INTERVAL 30 MINUTE]) AS window_start FROM halves)
SELECT window_start, source, count(*) AS messages,
       count(*) FILTER (price_date = strftime(published_at, '%Y-%m-%d')) AS same_day_messages,
       max(published_at) AS last_published_at
FROM placed GROUP BY ALL
"""

STREAM_PRICE_ALERTS = f"""
WITH {FEED}
SELECT feed_id, m.instrument_id, m.price_date, m.close_price, p.price_date AS reference_date,
       p.close_price AS reference_close
FROM valid_feed m
ASOF JOIN (FROM prices WHERE close_price > 0) p
    ON p.instrument_id = m.instrument_id AND p.currency = m.currency
    AND m.price_date >= p.price_date
WHERE abs(m.close_price::DECIMAL(30,6) - p.close_price) > 0.2 * p.close_price::DECIMAL(30,6)
"""

STREAM_FUND_NAV = f"""
WITH {LINES}
SELECT fund_id, position_date, count(*) AS line_count, sum(nav_usd) AS nav_usd
FROM lines GROUP BY ALL
"""

STREAM_POSITION_PRICE_MATCH = """
SELECT fund_id, position_date, count(*) AS position_count, count(price_id) AS matched_count,
       position_count - matched_count AS waiting_count, waiting_count = 0 AS ready
FROM positions p
LEFT JOIN prices c ON c.instrument_id = p.instrument_id AND price_date = position_date
GROUP BY fund_id, position_date
"""
