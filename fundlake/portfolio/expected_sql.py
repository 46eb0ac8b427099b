"""DuckDB reference queries that the tests compare with the portfolio jobs' output."""

from fundlake.valuation.expected_sql import LINES

# Shared common table expressions.

LATEST = """
latest AS (FROM positions WHERE position_date = (SELECT max(position_date) FROM positions))"""

_SECURITIES = (
    "securities AS (FROM instruments WHERE asset_class IS DISTINCT FROM 'CASH')"
)

SNAPSHOTS = """
usable AS (
    SELECT fund_id, instrument_id,
           first(round(quantity, 6) ORDER BY holding_id)::DECIMAL(20,6) AS quantity
    FROM holdings JOIN funds USING (fund_code) JOIN instruments USING (ticker)
    WHERE abs(round(quantity, 6)) < 100000000000000
    GROUP BY ALL
),
snapshots AS (
    SELECT fund_id, instrument_id, DATE '2026-02-01' - unnest(range(90))::INT AS position_date,
           quantity
    FROM usable
)"""

_UNITS = """
units AS (
    SELECT instrument_id, min(fund_id) AS held_fund_id
    FROM instruments JOIN funds USING (isin) GROUP BY ALL
)"""

_PAIRS = f"""{LATEST},
members AS (
    SELECT fund_id, instrument_id, count(*) OVER (PARTITION BY fund_id) AS size
    FROM latest JOIN instruments USING (instrument_id)
    WHERE quantity > 0 AND asset_class IS DISTINCT FROM 'CASH'
),
pairs AS (
    SELECT a.fund_id AS fund_a, b.fund_id AS fund_b, count(*) AS shared_count, a.size AS size_a,
           b.size AS size_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM members a JOIN members b ON a.instrument_id = b.instrument_id AND a.fund_id < b.fund_id
    GROUP BY a.fund_id, b.fund_id, a.size, b.size HAVING count(*) >= 2
)"""

# One statement per job.

POSITION_SNAPSHOTS = f"""
WITH {SNAPSHOTS}
SELECT row_number() OVER (ORDER BY fund_id, instrument_id, position_date) AS position_id, *
FROM snapshots
"""

ENRICH_POSITIONS = """
SELECT p.*, fund_code, fund_name, ticker, instrument_name, asset_class
FROM positions p JOIN funds USING (fund_id) JOIN instruments USING (instrument_id)
"""

POSITION_INTERVALS = """
WITH islands AS (
    SELECT *, position_date - (row_number() OVER (
        PARTITION BY fund_id, instrument_id, quantity ORDER BY position_date))::INT AS island
    FROM positions
)
SELECT fund_id, instrument_id, min(position_date) AS valid_from, max(position_date) AS valid_to,
       quantity, max(position_date) = (SELECT max(position_date) FROM positions) AS is_current
FROM islands GROUP BY fund_id, instrument_id, quantity, island
"""

MISSING_SNAPSHOTS = """
WITH booked AS (SELECT DISTINCT fund_id, position_date, true AS present FROM positions),
expected AS (
    SELECT fund_id, position_date
    FROM (SELECT fund_id, min(position_date) AS first_date FROM booked GROUP BY ALL)
    JOIN (SELECT DISTINCT position_date FROM booked) ON position_date >= first_date
),
grid AS (
    SELECT *, count(present) OVER (PARTITION BY fund_id ORDER BY position_date) AS seen
    FROM expected LEFT JOIN booked USING (fund_id, position_date)
)
SELECT fund_id, min(position_date) AS gap_start, max(position_date) AS gap_end,
       count(*) AS missing_days, gap_end = (SELECT max(position_date) FROM booked) AS still_open
FROM grid WHERE present IS NULL GROUP BY fund_id, seen
"""

IMPLIED_TRADES = """
WITH steps AS (
    SELECT fund_id, position_date AS trade_date,
           lag(position_date) OVER (PARTITION BY fund_id ORDER BY position_date) AS previous_date
    FROM (SELECT DISTINCT fund_id, position_date FROM positions)
    QUALIFY previous_date IS NOT NULL
),
before AS (FROM steps JOIN positions USING (fund_id) WHERE position_date = previous_date),
after AS (FROM steps JOIN positions USING (fund_id) WHERE position_date = trade_date)
SELECT fund_id, instrument_id, trade_date, previous_date,
       coalesce(b.quantity, 0) AS quantity_before, coalesce(a.quantity, 0) AS quantity_after,
       CASE WHEN quantity_before = 0 THEN 'OPEN' WHEN quantity_after = 0 THEN 'CLOSE'
            WHEN quantity_after > quantity_before THEN 'BUY' ELSE 'SELL' END AS trade_type
FROM before b FULL JOIN after a USING (fund_id, instrument_id, trade_date, previous_date)
WHERE quantity_before <> quantity_after
"""

HOLDING_LOTS = f"""
WITH {_SECURITIES},
daily AS (
    SELECT fund_id, instrument_id, position_date, sign,
           greatest(sign * coalesce(quantity, 0), 0) AS units
    FROM (SELECT DISTINCT fund_id, position_date FROM positions)
    JOIN (SELECT DISTINCT fund_id, instrument_id, unnest([1, -1]) AS sign FROM positions)
        USING (fund_id)
    LEFT JOIN positions USING (fund_id, instrument_id, position_date)
    SEMI JOIN securities USING (instrument_id) SEMI JOIN funds USING (fund_id)
),
moves AS (
    SELECT *, units - lag(units, 1, 0) OVER (
        PARTITION BY fund_id, instrument_id, sign ORDER BY position_date) AS move
    FROM daily QUALIFY move <> 0
),
spans AS (
    SELECT *, sum(abs(move)) OVER numbered AS high, sum(abs(move)) OVER numbered - abs(move) AS low
    FROM moves
    WINDOW numbered AS (PARTITION BY fund_id, instrument_id, sign, move > 0 ORDER BY position_date)
),
sales AS (
    SELECT fund_id, instrument_id, sign, position_date, low, high FROM spans WHERE move < 0
    UNION ALL
    SELECT fund_id, instrument_id, sign, NULL, sum(greatest(-move, 0)), sum(greatest(move, 0))
    FROM moves GROUP BY ALL
),
lots AS (
    SELECT fund_id, instrument_id, b.position_date AS opened_date, s.position_date AS closed_date,
           (sign * (least(b.high, s.high) - greatest(b.low, s.low)))::DECIMAL(20,6) AS quantity
    FROM spans b JOIN sales s USING (fund_id, instrument_id, sign)
    WHERE b.move > 0 AND least(b.high, s.high) > greatest(b.low, s.low)
),
ends AS (
    SELECT *, unnest([true, false]) AS is_cost,
           unnest([opened_date, coalesce(closed_date, last_date)]) AS day
    FROM lots JOIN (SELECT max(position_date) AS last_date FROM positions) ON true
),
valued AS (
    SELECT e.*, round(quantity * close_price * coalesce(rate, 1), 2)::DECIMAL(20,2) AS usd
    FROM ends e
    ASOF LEFT JOIN prices c ON c.instrument_id = e.instrument_id AND day >= price_date
    ASOF LEFT JOIN (FROM fx_rates WHERE to_currency = 'USD')
        ON from_currency = currency AND day >= rate_date
)
SELECT fund_id, instrument_id, opened_date, closed_date, quantity,
       max(usd) FILTER (is_cost) AS cost_usd, max(usd) FILTER (NOT is_cost) AS value_usd,
       value_usd - cost_usd AS gain_usd
FROM valued GROUP BY fund_id, instrument_id, opened_date, closed_date, quantity
"""

FUND_TURNOVER = f"""
WITH {LINES}, {_SECURITIES},
quotes AS (
    SELECT instrument_id, price_date, close_price, coalesce(rate, 1) AS rate
    FROM prices LEFT JOIN fx_rates
        ON from_currency = currency AND to_currency = 'USD' AND rate_date = price_date
),
trades AS (
    SELECT fund_id, trade_date, quantity_after - quantity_before AS units,
           round(units * close_price * rate, 2)::DECIMAL(20,2) AS usd
    FROM ({IMPLIED_TRADES}) t SEMI JOIN securities USING (instrument_id)
    LEFT JOIN quotes q ON q.instrument_id = t.instrument_id AND price_date = trade_date
),
months AS (
    SELECT fund_id, date_trunc('month', position_date)::DATE AS month_start,
           sum(nav_usd)::DOUBLE / count(DISTINCT position_date) AS average_nav_usd
    FROM lines GROUP BY ALL
)
SELECT m.*, count(units) AS trade_count, count(units) - count(usd) AS unpriced_trades,
       coalesce(sum(usd) FILTER (units > 0), 0) AS bought_usd,
       coalesce(sum(-usd) FILTER (units < 0), 0) AS sold_usd,
       if(average_nav_usd > 0, least(bought_usd, sold_usd) / average_nav_usd, NULL) AS turnover
FROM months m
LEFT JOIN trades t ON t.fund_id = m.fund_id AND date_trunc('month', trade_date) = month_start
GROUP BY m.fund_id, month_start, average_nav_usd
"""

HOLDINGS_RECONCILIATION = f"""
WITH {LATEST},
book AS (
    SELECT fund_code, ticker, quantity AS book_quantity
    FROM latest JOIN funds USING (fund_id) JOIN instruments USING (instrument_id)
),
custodian AS (
    SELECT fund_code, ticker, sum(quantity) AS custodian_quantity FROM holdings
    WHERE fund_code IS NOT NULL AND ticker IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT *, coalesce(custodian_quantity, 0) - coalesce(book_quantity, 0) AS difference,
       CASE WHEN custodian_quantity IS NULL THEN 'BOOK_ONLY'
            WHEN book_quantity IS NULL THEN 'CUSTODIAN_ONLY' ELSE 'QUANTITY' END AS break_type
FROM book FULL JOIN custodian USING (fund_code, ticker) WHERE difference <> 0
"""

FUND_OVERLAP = f"WITH {_PAIRS} SELECT * FROM pairs"

FUND_FAMILIES = f"""
WITH RECURSIVE {_PAIRS},
links AS (
    SELECT unnest([fund_a, fund_b]) AS a, unnest([fund_b, fund_a]) AS b
    FROM pairs WHERE 4 * shared_count >= size_a + size_b - shared_count
),
reached AS (
    SELECT DISTINCT fund_id, fund_id AS origin FROM members
    UNION
    SELECT b, origin FROM reached JOIN links ON a = fund_id WHERE origin < b
)
SELECT fund_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY fund_id
"""

FUND_HOLDING_CHAINS = f"""
WITH RECURSIVE {LATEST}, {_UNITS},
links AS (
    SELECT DISTINCT fund_id, held_fund_id
    FROM latest JOIN units USING (instrument_id) JOIN funds USING (fund_id) WHERE quantity > 0
),
walks AS (
    SELECT *, 1 AS depth FROM links
    UNION
    SELECT w.fund_id, l.held_fund_id, depth + 1
    FROM walks w JOIN links l ON l.fund_id = w.held_fund_id
    WHERE depth < (SELECT count(DISTINCT held_fund_id) FROM links)
),
chains AS (SELECT fund_id, held_fund_id, min(depth) AS depth FROM walks GROUP BY ALL)
SELECT *, EXISTS (FROM chains b WHERE b.fund_id = c.held_fund_id AND b.held_fund_id = c.fund_id)
    AS circular
FROM chains c
"""

_MIX_LEVEL = """
mix{level} AS (
    SELECT w.fund_id, if(m.fund_id IS NULL, w.asset_class, m.asset_class) AS asset_class,
           sum(w.weight * coalesce(m.weight, 1)) AS weight
    FROM weights w LEFT JOIN mix{before} m ON m.fund_id = w.held_fund_id GROUP BY 1, 2
)"""

LOOK_THROUGH_ALLOCATION = f"""
WITH {LINES}, {_UNITS},
weights AS (
    SELECT fund_id, asset_class, held_fund_id,
           nav_usd / sum(nav_usd) OVER (PARTITION BY fund_id) AS weight
    FROM lines LEFT JOIN units USING (instrument_id)
    WHERE nav_usd > 0 AND position_date = (SELECT max(position_date) FROM positions)
),
mix0 AS (SELECT fund_id, asset_class, sum(weight) AS weight FROM weights GROUP BY ALL),
{",".join(_MIX_LEVEL.format(level=level, before=level - 1) for level in range(1, 6))}
SELECT * FROM mix5 WHERE weight > 0
"""
