"""DuckDB queries that give the expected results of the valuation jobs in tests."""

from fundlake.market.expected_sql import CHAINS, FEED

# Shared common table expressions.

_LINES_AT = """(
    SELECT p.*, fund_code, fund_name, fund_type, base_currency, ticker, instrument_name,
           asset_class, close_price, c.currency AS price_currency, rate AS usd_rate,
           coalesce(rate, 1)::DECIMAL(18,8) AS fx_to_usd,
           round(quantity * close_price * coalesce(rate, 1), 2)::DECIMAL(20,2) AS nav_usd
    FROM {closes} c
    LEFT JOIN (FROM fx_rates WHERE to_currency = 'USD')
        ON (from_currency, rate_date) = (c.currency, price_date)
    JOIN positions p ON p.instrument_id = c.instrument_id AND position_date = price_date
    JOIN instruments ON instruments.instrument_id = p.instrument_id
    JOIN funds USING (fund_id)
)"""

LINES = "lines AS " + _LINES_AT.format(closes="prices")
RESTATED_LINES = f"{FEED}, restated_lines AS " + _LINES_AT.format(
    closes="merged_prices"
)

# Exact division of nav_usd by to_usd, rounded to cents with ties away from zero.
CONVERTED = """CASE WHEN to_usd > 0 THEN (
    sign(nav_usd) * ((abs(nav_usd * 100)::HUGEINT * 200000000 + (to_usd * 100000000)::HUGEINT)
                     // (2 * (to_usd * 100000000)::HUGEINT))
)::DECIMAL(36,0) * 0.01 END::DECIMAL(38,2)"""

# One statement per job.

DAILY_NAV = f"""
WITH {LINES}
SELECT fund_code, fund_name, position_date, ticker, instrument_name, asset_class, quantity,
       close_price, price_currency, fx_to_usd, nav_usd
FROM lines
"""

NAV_VIEW_SQL = f"""
WITH {LINES}
SELECT fund_code, position_date, ticker, asset_class, nav_usd, 'EUR_DEFENSIVE' AS sleeve
FROM lines WHERE price_currency = 'EUR' AND asset_class IN ('BOND', 'CASH')
"""

FUND_DAILY_NAV = f"""
WITH {LINES}
SELECT p.fund_id, p.position_date, count(*) AS position_count, count(nav_usd) AS line_count,
       count(*) FILTER (price_currency <> 'USD' AND usd_rate IS NULL) AS fallback_lines,
       sum(nav_usd) AS nav_usd
FROM positions p LEFT JOIN lines USING (position_id)
WHERE p.fund_id IN (SELECT fund_id FROM funds)
GROUP BY p.fund_id, p.position_date
"""

NAV_BASE_CURRENCY = f"""
WITH {LINES},
days AS (
    SELECT fund_id, position_date, base_currency, sum(nav_usd) AS nav_usd FROM lines GROUP BY ALL
),
rated AS (
    SELECT d.*, (CASE WHEN base_currency = 'USD' THEN 1 ELSE rate END)::DECIMAL(28,8) AS to_usd
    FROM days d LEFT JOIN fx_rates
        ON from_currency = base_currency AND to_currency = 'USD' AND rate_date = position_date
)
SELECT * EXCLUDE (to_usd), to_usd::DECIMAL(18,8) AS base_to_usd, {CONVERTED} AS nav_base FROM rated
"""

NAV_LAST_KNOWN_PRICE = """
SELECT position_id, price_date, close_price, rate_date,
       (CASE WHEN price_date IS NOT NULL THEN coalesce(rate, 1) END)::DECIMAL(18,8) AS fx_to_usd,
       round(quantity * close_price * coalesce(rate, 1), 2)::DECIMAL(20,2) AS nav_usd
FROM positions p
ASOF LEFT JOIN prices c ON c.instrument_id = p.instrument_id AND position_date >= price_date
ASOF LEFT JOIN (FROM fx_rates WHERE to_currency = 'USD') x
    ON from_currency = currency AND position_date >= rate_date
"""

VALUATION_GAPS = """
SELECT position_id, fund_id, p.instrument_id, position_date,
       CASE WHEN fund_id NOT IN (SELECT fund_id FROM funds) THEN 'NO_FUND'
            WHEN p.instrument_id NOT IN (SELECT instrument_id FROM instruments) THEN 'NO_INSTRUMENT'
            WHEN close_price IS NULL THEN 'NO_PRICE'
            WHEN close_price <= 0 THEN 'BAD_PRICE'
            WHEN currency <> 'USD' AND rate IS NULL THEN 'NO_RATE'
            WHEN rate <= 0 THEN 'BAD_RATE' END AS problem,
       currency AS price_currency
FROM positions p
LEFT JOIN prices c ON c.instrument_id = p.instrument_id AND price_date = position_date
LEFT JOIN fx_rates ON from_currency = currency AND to_currency = 'USD' AND rate_date = price_date
WHERE problem IS NOT NULL
"""

ATTACH_FX = """
SELECT instrument_id, price_date AS position_date, close_price, currency AS price_currency,
       rate AS usd_rate, coalesce(rate, 1)::DECIMAL(18,8) AS fx_to_usd
FROM prices
LEFT JOIN fx_rates ON from_currency = currency AND to_currency = 'USD' AND rate_date = price_date
"""

FX_FALLBACK_IMPACT = f"""
WITH RECURSIVE {CHAINS}, {LINES},
revalued AS (
    SELECT *, round(quantity * close_price * rate::VARCHAR::DECIMAL(18,8), 2) AS implied
    FROM lines LEFT JOIN best_chains ON rate_date = position_date AND codes[1] = price_currency
    WHERE price_currency <> 'USD' AND usd_rate IS NULL
)
SELECT fund_id, position_date, count(*) AS fallback_lines,
       count(*) - count(implied) AS unconvertible_lines,
       sum(if(implied IS NULL, 0, nav_usd)) AS reported_usd,
       coalesce(sum(implied), 0) AS implied_usd, reported_usd - implied_usd AS overstated_usd
FROM revalued GROUP BY fund_id, position_date
"""

NAV_RESTATEMENT = f"""
WITH {LINES}, {RESTATED_LINES}
SELECT a.fund_id, a.position_date, coalesce(sum(b.nav_usd), 0) AS nav_before,
       sum(a.nav_usd) AS nav_after, nav_after - nav_before AS nav_change
FROM restated_lines a LEFT JOIN lines b USING (position_id)
GROUP BY a.fund_id, a.position_date HAVING nav_change <> 0
"""

NAV_CHANGE_ATTRIBUTION = f"""
WITH {LINES},
before AS (SELECT * REPLACE (position_date + 1 AS position_date) FROM lines),
steps AS (
    SELECT fund_id, position_date, y.nav_usd AS v0,
           round(y.quantity * t.close_price * y.fx_to_usd, 2) AS v1,
           round(y.quantity * t.close_price * t.fx_to_usd, 2) AS v2, t.nav_usd AS v3
    FROM lines t FULL JOIN before y USING (fund_id, instrument_id, position_date)
)
SELECT fund_id, position_date, coalesce(sum(v1 - v0), 0) AS price_effect,
       coalesce(sum(v2 - v1), 0) AS fx_effect, coalesce(sum(v3 - v2), 0) AS trade_effect,
       sum(CASE WHEN v0 IS NULL THEN v3 WHEN v3 IS NULL THEN -v0 ELSE 0 END) AS coverage_effect,
       sum(v3) - sum(v0) AS nav_change
FROM steps GROUP BY ALL HAVING nav_change IS NOT NULL
"""

ASSET_ALLOCATION = f"""
WITH {LINES},
days AS (
    SELECT fund_id, position_date,
           sum(if(asset_class = 'EQUITY', nav_usd, 0)) AS equity_usd,
           sum(if(asset_class = 'BOND', nav_usd, 0)) AS bond_usd,
           sum(if(asset_class = 'CASH', nav_usd, 0)) AS cash_usd,
           sum(if(asset_class = 'ETF', nav_usd, 0)) AS etf_usd,
           sum(if(asset_class IN ('EQUITY', 'BOND', 'CASH', 'ETF'), 0, nav_usd)) AS other_usd,
           sum(nav_usd) AS nav_usd
    FROM lines GROUP BY ALL
)
SELECT *, equity_usd / nullif(nav_usd, 0) AS equity_weight,
       cash_usd / nullif(nav_usd, 0) AS cash_weight
FROM days
"""

CURRENCY_EXPOSURE = f"""
WITH {LINES}
SELECT fund_id, position_date, price_currency, sum(greatest(nav_usd, 0)) AS long_usd,
       sum(least(nav_usd, 0)) AS short_usd, sum(nav_usd) AS net_usd,
       sum(abs(nav_usd))
           / nullif(sum(sum(abs(nav_usd))) OVER (PARTITION BY fund_id, position_date), 0)
           AS gross_share
FROM lines GROUP BY fund_id, position_date, price_currency
"""

INSTRUMENT_EXPOSURE = f"""
WITH {LINES}
SELECT instrument_id, position_date, count(*) AS fund_count, sum(quantity) AS net_quantity,
       sum(nav_usd) AS net_usd, sum(abs(nav_usd)) AS gross_usd,
       first(fund_id ORDER BY abs(nav_usd) DESC, fund_id) AS largest_fund_id
FROM lines GROUP BY ALL
"""

ASSETS_ROLLUP = f"""
WITH {LINES}
SELECT position_date,
       ['BOTH', 'TYPE', 'CLASS', 'TOTAL'][grouping(fund_type, asset_class) + 1] AS group_level,
       fund_type, asset_class, count(*) AS line_count, count(DISTINCT fund_id) AS fund_count,
       sum(nav_usd) AS nav_usd
FROM lines GROUP BY position_date, CUBE (fund_type, asset_class)
"""

TOP_HOLDINGS = f"""
WITH {LINES},
month_ends AS (
    SELECT * FROM lines WHERE nav_usd > 0
    QUALIFY position_date
        = max(position_date) OVER (PARTITION BY fund_id, date_trunc('month', position_date))
)
SELECT fund_id, position_date, (row_number() OVER ranked)::INT AS holding_rank, instrument_id,
       nav_usd, nav_usd / sum(nav_usd) OVER whole AS weight,
       sum(nav_usd) OVER ranked / sum(nav_usd) OVER whole AS cumulative_weight
FROM month_ends
WINDOW whole AS (PARTITION BY fund_id, position_date),
       ranked AS (PARTITION BY fund_id, position_date ORDER BY nav_usd DESC, instrument_id)
QUALIFY holding_rank <= 10
"""
