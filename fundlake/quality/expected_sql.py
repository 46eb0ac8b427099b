"""DuckDB reference queries that the tests compare with the output of the audit jobs.

Tables and columns are hardcoded rather than derived from the declared schema, so that an error
in a schema declaration causes a mismatch.
"""

from fundlake.reporting.expected_sql import TIME_ZONES_CTE

_STORED_ID_COLUMNS = {
    "fund_clients": "client_id",
    "funds": "fund_id",
    "client_fund_subscriptions": "subscription_id",
    "instruments": "instrument_id",
    "positions": "position_id",
    "prices": "price_id",
    "fx_rates": "fx_rate_id",
    "benchmark_values": "benchmark_id",
    "report_runs": "run_id",
}
_ID_COLUMNS = _STORED_ID_COLUMNS | {
    "subscription_rules": "rule_id",
    "holdings": "holding_id",
    "price_feed": "feed_id",
}
_REQUIRED_COLUMNS = {
    "subscription_rules": ["client_code"],
    "holdings": ["fund_code", "ticker", "quantity"],
    "price_feed": ["ticker", "price_date", "close_price", "currency"],
    "fund_clients": ["client_code", "client_name", "email"],
    "funds": ["fund_code", "fund_name"],
    "instruments": ["ticker", "instrument_name"],
    "prices": ["currency"],
    "fx_rates": ["from_currency", "to_currency"],
    "benchmark_values": ["benchmark_code"],
}
_BYTE_LIMITS = {
    "subscription_rules": {"client_code": 20, "fund_code": 20},
    "holdings": {"fund_code": 20, "ticker": 20},
    "price_feed": {"ticker": 20, "currency": 3, "source": 50},
}
_FOREIGN_KEYS = {
    "client_fund_subscriptions": {"client_id": "fund_clients", "fund_id": "funds"},
    "positions": {"fund_id": "funds", "instrument_id": "instruments"},
    "prices": {"instrument_id": "instruments"},
    "report_runs": {"client_id": "fund_clients", "fund_id": "funds"},
    "subscription_rules": {"client_code": "fund_clients", "fund_code": "funds"},
    "holdings": {"fund_code": "funds", "ticker": "instruments"},
    "price_feed": {"ticker": "instruments"},
}
_EXPECTED_VALUES = {
    ("fund_clients", "report_template"): ("STANDARD", "DETAILED", "COMPACT"),
    ("funds", "fund_type"): ("EQUITY", "BOND", "MIXED", "MONEY_MARKET"),
    ("instruments", "asset_class"): ("EQUITY", "BOND", "CASH", "ETF"),
    ("report_runs", "status"): ("PENDING", "RUNNING", "COMPLETED", "FAILED"),
}

ROW_COUNT_AUDIT = "\nUNION ALL ".join(
    f"SELECT '{table}' AS entity, count(*) AS row_count FROM {table}"
    for table in _STORED_ID_COLUMNS
)

READINESS_CHECKS = """
SELECT *, row_count > 0 AS found FROM (VALUES
    ('positions', (SELECT count(*) FROM positions WHERE position_date = '2026-01-31')),
    ('prices', (SELECT count(*) FROM prices WHERE price_date = '2026-01-31')),
    ('benchmark_values', (SELECT count(*) FROM benchmark_values WHERE value_date = '2026-01-31')),
    ('report_runs', (SELECT count(*) FROM report_runs WHERE run_date = '2026-01-31')),
    ('usd_rates',
     (SELECT count(*) FROM fx_rates WHERE rate_date = '2026-01-31' AND to_currency = 'USD')),
    ('active_subscriptions', (SELECT count(*) FROM client_fund_subscriptions WHERE is_active = 1)),
    ('open_runs', (SELECT count(*) FROM report_runs WHERE status IN ('PENDING', 'RUNNING')))
) checks(check_name, row_count)
"""

VALUE_LIST_AUDIT = "\nUNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS found_value, count(*) AS row_count,
           CASE WHEN {column} IS NULL THEN 'MISSING' WHEN {column} IN {expected_values} THEN 'LISTED'
                WHEN regexp_full_match({column}, '[ -~]*') AND upper(trim({column})) IN {expected_values}
                THEN 'VARIANT' ELSE 'UNLISTED' END AS verdict
    FROM {table} GROUP BY {column}"""
    for (table, column), expected_values in _EXPECTED_VALUES.items()
)

MASTER_DATA_ISSUES = rf"""
WITH {TIME_ZONES_CTE},
convertible AS (
    SELECT from_currency FROM fx_rates WHERE to_currency = 'USD' AND rate > 0 UNION SELECT 'USD'
),
found(table_name, rule, row_key, found_value) AS (
    SELECT 'fund_clients', 'MALFORMED_EMAIL', client_id, email FROM fund_clients
    WHERE NOT regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+')
    UNION ALL SELECT 'fund_clients', 'SHARED_EMAIL', client_id, email FROM fund_clients
    QUALIFY count(*) OVER (PARTITION BY email) > 1
    UNION ALL SELECT 'fund_clients', 'UNKNOWN_TIMEZONE', client_id, timezone FROM fund_clients
    WHERE timezone NOT IN (FROM zones)
    UNION ALL SELECT 'fund_clients', 'NO_USD_RATE', client_id, preferred_currency FROM fund_clients
    WHERE preferred_currency NOT IN (FROM convertible)
    UNION ALL SELECT 'funds', 'NO_USD_RATE', fund_id, base_currency FROM funds
    WHERE base_currency NOT IN (FROM convertible)
    UNION ALL SELECT 'funds', 'UNKNOWN_BENCHMARK', fund_id, benchmark_code FROM funds
    WHERE benchmark_code NOT IN (SELECT benchmark_code FROM benchmark_values)
    UNION ALL SELECT 'funds', 'SHARED_ISIN', fund_id, isin FROM funds
    QUALIFY count(*) OVER (PARTITION BY isin) > 1
    UNION ALL SELECT 'instruments', 'SHARED_ISIN', instrument_id, isin FROM instruments
    QUALIFY count(*) OVER (PARTITION BY isin) > 1
)
SELECT * FROM found WHERE found_value <> ''
"""

CHECK_NOT_NULL = "\nUNION ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS rule, {_ID_COLUMNS[table]} AS row_key
    FROM {table} WHERE coalesce({column}::VARCHAR, '') = ''"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)

CHECK_LENGTHS = "\nUNION ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS rule, {_ID_COLUMNS[table]} AS row_key,
           strlen({column})::INT AS byte_count, {limit} AS byte_limit
    FROM {table} WHERE strlen({column}) > {limit}"""
    for table, limits in _BYTE_LIMITS.items()
    for column, limit in limits.items()
)

CHECK_FOREIGN_KEYS = "\nUNION ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS rule, {_ID_COLUMNS[table]} AS row_key FROM {table}
    WHERE {column}::VARCHAR <> '' AND {column} NOT IN (SELECT {column} FROM {parent})"""
    for table, foreign_keys in _FOREIGN_KEYS.items()
    for column, parent in foreign_keys.items()
)

CHECK_PRIMARY_KEY = "\nUNION ALL ".join(
    f"""
    SELECT *, null_ids = 0 AND repeated_ids = 0 AS passed FROM (
        SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_ids,
               count(DISTINCT {key}) FILTER (copies > 1) AS repeated_ids,
               count({key}) - count(DISTINCT {key}) AS surplus_rows
        FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS copies FROM {table}))"""
    for table, key in _ID_COLUMNS.items()
)

CHECK_UNIQUE = """
WITH keyed(table_name, row_key, first_part, second_part) AS (
    SELECT 'subscription_rules', rule_id, client_code, fund_code FROM subscription_rules
    UNION SELECT 'holdings', holding_id, fund_code, ticker FROM holdings
    UNION SELECT 'price_feed', feed_id, ticker, price_date FROM price_feed
),
whole AS (FROM keyed WHERE first_part <> '' AND second_part <> ''),
taken(table_name, first_part, second_part) AS (
    SELECT 'subscription_rules', client_code, fund_code
    FROM client_fund_subscriptions JOIN fund_clients USING (client_id) JOIN funds USING (fund_id)
    UNION
    SELECT 'price_feed', ticker, strftime(price_date, '%Y-%m-%d')
    FROM prices JOIN instruments USING (instrument_id)
)
SELECT table_name, 'REPEATED' AS rule, row_key FROM whole
QUALIFY row_key > min(row_key) OVER (PARTITION BY table_name, first_part, second_part)
UNION ALL
SELECT table_name, 'STORED', row_key FROM whole NATURAL JOIN taken
"""

CONFORM_NUMBERS = r"""
WITH written(table_name, row_key, given, too_large) AS (
    SELECT 'holdings', holding_id, quantity::VARCHAR, 100000000000000 FROM holdings
    UNION SELECT 'price_feed', feed_id, close_price, 1000000000000 FROM price_feed
),
judged AS (
    SELECT *, round(TRY_CAST(regexp_extract(given, '-?[0-9]+(\.[0-9]{1,7})?') AS DECIMAL(37,7)), 6)
               AS rounded,
           CASE WHEN coalesce(given, '') = '' THEN 'MISSING'
                WHEN NOT regexp_full_match(given, '-?[0-9]+(\.[0-9]+)?') THEN 'NOT_A_NUMBER'
                WHEN rounded IS NULL OR abs(rounded) >= too_large THEN 'TOO_LARGE'
                WHEN length(rtrim(split_part(given, '.', 2), '0')) > 6 THEN 'ROUNDED'
                ELSE 'EXACT' END AS outcome
    FROM written
)
SELECT table_name, row_key, outcome,
       if(outcome IN ('ROUNDED', 'EXACT'), rounded, NULL)::DECIMAL(20,6) AS conformed
FROM judged
"""
