"""What the risk jobs return, stated plainly in DuckDB's SQL. The tests compare the two."""

from fundlake.portfolio.expected_sql import LATEST
from fundlake.valuation.expected_sql import LINES

# Shared common table expressions.

_USD_PRICES_CTE = """
usd_prices AS (
    SELECT instrument_id, price_date,
           close_price::DECIMAL(19,6) * if(currency = 'USD', 1, rate) AS price
    FROM prices
    LEFT JOIN fx_rates ON (from_currency, to_currency, rate_date) = (currency, 'USD', price_date)
    WHERE close_price > 0 AND (currency = 'USD' OR rate > 0)
),
usd_steps AS (
    SELECT t.*, y.price AS price_before
    FROM usd_prices t
    JOIN usd_prices y ON y.instrument_id = t.instrument_id AND y.price_date = t.price_date - 1
)"""

_RETURNS_CTE = f"""{_USD_PRICES_CTE},
fund_returns AS (
    SELECT fund_id, price_date AS return_date, count(*) AS instrument_count,
           sum(quantity * price) / sum(quantity * price_before) - 1 AS fund_return
    FROM positions p
    JOIN usd_steps s ON s.instrument_id = p.instrument_id AND price_date = position_date + 1
    GROUP BY ALL HAVING sum(quantity * price) > 0 AND sum(quantity * price_before) > 0
),
compared AS (
    SELECT r.*, t.index_value / y.index_value - 1 AS benchmark_return,
           fund_return - benchmark_return AS excess_return
    FROM fund_returns r JOIN funds f USING (fund_id)
    LEFT JOIN benchmark_values t ON t.benchmark_code = f.benchmark_code
        AND t.value_date = return_date AND t.index_value > 0
    LEFT JOIN benchmark_values y ON y.benchmark_code = f.benchmark_code
        AND y.value_date = return_date - 1 AND y.index_value > 0
)"""

# One statement per job.

FUND_RETURNS_VS_BENCHMARK = f"WITH {_RETURNS_CTE} SELECT * FROM compared"

FUND_BENCHMARK_RISK = f"""
WITH {_RETURNS_CTE}
SELECT fund_id, count(*) AS day_count, stddev_samp(fund_return) * sqrt(365) AS volatility,
       stddev_samp(excess_return) * sqrt(365) AS tracking_error,
       covar_samp(fund_return, benchmark_return) / nullif(var_samp(benchmark_return), 0) AS beta
FROM compared WHERE benchmark_return IS NOT NULL GROUP BY ALL HAVING count(*) >= 20
"""

FUND_MONTHLY_RANKING = f"""
WITH {_RETURNS_CTE},
months AS (
    SELECT fund_id, date_trunc('month', return_date)::DATE AS month_start, fund_type,
           count(*) AS return_days, product(1 + fund_return) AS growth
    FROM fund_returns JOIN funds USING (fund_id) GROUP BY ALL HAVING count(*) >= 15
)
SELECT *,
       (rank() OVER (PARTITION BY month_start, fund_type ORDER BY round(growth, 8) DESC))::INT
           AS peer_rank,
       count(*) OVER (PARTITION BY month_start, fund_type) AS peer_count
FROM months
"""

FUND_DRAWDOWN = f"""
WITH {_RETURNS_CTE},
levels AS (
    SELECT *, product(1 + fund_return) OVER (PARTITION BY fund_id ORDER BY return_date) AS level
    FROM fund_returns
),
peaks AS (
    SELECT *, greatest(1, max(level) OVER (PARTITION BY fund_id ORDER BY return_date)) AS peak
    FROM levels
)
SELECT fund_id, count(*) AS return_days, last(level ORDER BY return_date) AS final_index,
       max(peak) AS peak_index, min(level / peak) AS worst_ratio
FROM peaks GROUP BY ALL
"""

VALUE_AT_RISK = f"""
WITH {_USD_PRICES_CTE}, {LATEST},
exposures AS (
    SELECT fund_id, p.instrument_id, (quantity * price)::DOUBLE AS exposure
    FROM latest p
    JOIN usd_prices u ON u.instrument_id = p.instrument_id AND price_date = position_date
),
replayed AS (
    SELECT *, unnest((SELECT list(DISTINCT price_date) FROM usd_steps)) AS price_date
    FROM exposures
),
losses AS (
    SELECT fund_id, -sum(exposure * coalesce(price / price_before - 1, 0)) AS loss
    FROM replayed LEFT JOIN usd_steps USING (instrument_id, price_date)
    GROUP BY fund_id, price_date
),
worst AS (
    SELECT * FROM losses
    QUALIFY 100 * row_number() OVER (PARTITION BY fund_id ORDER BY loss)
        >= 95 * count(*) OVER (PARTITION BY fund_id)
)
SELECT fund_id, exposure_usd, min(loss) AS var_usd, avg(loss) AS shortfall_usd
FROM (SELECT fund_id, sum(exposure) AS exposure_usd FROM exposures GROUP BY ALL)
LEFT JOIN worst USING (fund_id) GROUP BY ALL
"""

STRESS_TEST = f"""
WITH {LINES},
shocked AS (
    SELECT *, unnest([-0.015, 0, 0.015])::DECIMAL(4,3) AS price_shock
    FROM lines WHERE position_date = (SELECT max(position_date) FROM positions)
),
shifted AS (SELECT *, unnest([-0.005, 0, 0.005])::DECIMAL(4,3) AS fx_shift FROM shocked)
SELECT fund_id, price_shock, fx_shift, count(*) AS line_count,
       sum(quantity::DOUBLE * close_price
           * (1 + price_shock * CASE asset_class WHEN 'CASH' THEN 0 WHEN 'BOND' THEN 0.3 ELSE 1 END)
           * (fx_to_usd + if(price_currency = 'USD', 0, fx_shift))) AS nav_usd
FROM shifted GROUP BY fund_id, price_shock, fx_shift
"""

CONCENTRATION_BREACHES = f"""
WITH {LINES},
weighed AS (
    SELECT *, sum(nav_usd) OVER (PARTITION BY fund_id, position_date) AS long_usd,
           dense_rank() OVER (PARTITION BY fund_id ORDER BY position_date DESC) AS days_back
    FROM lines WHERE nav_usd > 0
),
breaches AS (
    SELECT *, days_back - rank() OVER (PARTITION BY fund_id, instrument_id ORDER BY days_back) spell
    FROM weighed WHERE nav_usd * 4 > long_usd AND asset_class IS DISTINCT FROM 'CASH'
)
SELECT fund_id, instrument_id, min(position_date) AS first_date, max(position_date) AS last_date,
       count(*) AS breach_days, max(nav_usd::DOUBLE / long_usd::DOUBLE) AS peak_weight,
       min(days_back) = 1 AS still_open
FROM breaches GROUP BY fund_id, instrument_id, spell
"""

RETURN_CONTRIBUTION = """
WITH closes AS (
    SELECT DISTINCT ON (instrument_id, price_date) * FROM prices ORDER BY price_id DESC
),
rates AS (
    SELECT DISTINCT ON (from_currency, rate_date) * FROM fx_rates
    WHERE to_currency = 'USD' ORDER BY fx_rate_id DESC
),
usd_prices AS (
    SELECT instrument_id, price_date,
           close_price::DECIMAL(19,6) * if(currency = 'USD', 1, rate) AS price
    FROM closes LEFT JOIN rates ON (from_currency, rate_date) = (currency, price_date)
    WHERE close_price > 0 AND (currency = 'USD' OR rate > 0)
),
held AS (
    SELECT fund_id, p.instrument_id, t.price_date AS day,
           date_trunc('month', t.price_date)::DATE AS month_start,
           quantity * y.price AS opening, quantity * t.price AS closing
    FROM positions p SEMI JOIN funds USING (fund_id)
    JOIN usd_prices y ON y.instrument_id = p.instrument_id AND y.price_date = position_date
    JOIN usd_prices t ON t.instrument_id = p.instrument_id AND t.price_date = position_date + 1
),
days AS (
    SELECT fund_id, day, sum(opening) AS total,
           coalesce(product(sum(closing) / sum(opening)) OVER (
               PARTITION BY fund_id, month_start ORDER BY day
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS growth
    FROM held GROUP BY fund_id, month_start, day HAVING sum(opening) > 0 AND sum(closing) > 0
)
SELECT fund_id, month_start, instrument_id, count(DISTINCT day) AS day_count,
       sum((closing - opening) / total * growth) AS contribution
FROM held JOIN days USING (fund_id, day) GROUP BY ALL
"""
