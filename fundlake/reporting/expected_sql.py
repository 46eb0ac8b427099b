"""What the reporting jobs return, stated plainly in DuckDB's SQL. The tests compare the two."""

from fundlake.market.expected_sql import FEED
from fundlake.valuation.expected_sql import CONVERTED, LINES

# Shared common table expressions.

REQUESTED_PAIRS_CTE = """
requested AS (
    SELECT DISTINCT client_id, fund_id
    FROM subscription_rules r JOIN fund_clients USING (client_code)
    JOIN funds f ON r.fund_code IS NULL OR r.fund_code = f.fund_code
)"""

ACTIVE_SUBSCRIPTIONS_CTE = """
active AS (
    SELECT client_id, fund_id, subscribed_at, email, client_name, report_template, timezone,
           preferred_currency, client_code, fund_code, fund_name
    FROM client_fund_subscriptions s JOIN fund_clients USING (client_id) JOIN funds USING (fund_id)
    WHERE s.is_active = 1
)"""

# DuckDB also knows some abbreviations that are not IANA names.
TIME_ZONES_CTE = """
zones AS (
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND (length(name) <> 3 OR name IN (
        'CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
)"""

_NOW = "TIMESTAMP '2026-02-01 06:00:00'"
_REPORT_PATH_SQL = (
    "format('reports/{}/client-{}/fund-{}.pdf', run_date, client_id, fund_code)"
)

# One statement per job.

SUBSCRIBE_CLIENTS = f"""
WITH {REQUESTED_PAIRS_CTE}
SELECT row_number() OVER (ORDER BY client_id, fund_id) AS subscription_id, client_id, fund_id,
       {_NOW} AS subscribed_at, NULL::TIMESTAMP AS unsubscribed_at, 1 AS is_active
FROM requested
"""

SUBSCRIPTION_MERGE = f"""
WITH {REQUESTED_PAIRS_CTE},
judged AS (
    SELECT *, CASE WHEN subscription_id IS NULL THEN 'INSERTED'
                   WHEN asked AND is_active IS DISTINCT FROM 1 THEN 'REACTIVATED'
                   ELSE 'KEPT' END AS action
    FROM client_fund_subscriptions
    FULL JOIN (SELECT *, true AS asked FROM requested) USING (client_id, fund_id)
)
SELECT coalesce(subscription_id, (SELECT greatest(max(subscription_id), 0) FROM judged)
           + row_number() OVER (PARTITION BY action ORDER BY client_id, fund_id))
           AS subscription_id,
       client_id, fund_id, if(action = 'KEPT', subscribed_at, {_NOW}) AS subscribed_at,
       if(action = 'KEPT', unsubscribed_at, NULL) AS unsubscribed_at,
       if(action = 'KEPT', is_active, 1) AS is_active, action
FROM judged
"""

RESOLVE_SUBSCRIPTIONS = f"""
WITH {ACTIVE_SUBSCRIPTIONS_CTE}
SELECT client_id, fund_id, subscribed_at, client_code, client_name, email, report_template,
       fund_code, fund_name
FROM active
"""

SUBSCRIPTION_CONFLICTS = """
SELECT * FROM (
    SELECT subscription_id, unnest([
        if(coalesce(s.is_active, -1) NOT IN (0, 1), 'BAD_FLAG', NULL),
        if(s.is_active = 1 AND unsubscribed_at IS NOT NULL, 'ENDED_BUT_ACTIVE', NULL),
        if(s.is_active = 0 AND unsubscribed_at IS NULL, 'INACTIVE_WITHOUT_END', NULL),
        if(unsubscribed_at < subscribed_at, 'ENDS_BEFORE_START', NULL),
        if(s.is_active = 1 AND c.is_active IS DISTINCT FROM 1, 'CLIENT_NOT_ACTIVE', NULL),
        if(s.is_active = 1 AND f.is_active IS DISTINCT FROM 1, 'FUND_NOT_ACTIVE', NULL)
    ]) AS conflict, client_id, fund_id
    FROM client_fund_subscriptions s
    LEFT JOIN fund_clients c USING (client_id) LEFT JOIN funds f USING (fund_id)
) WHERE conflict IS NOT NULL
"""

SUBSCRIPTION_MOVEMENTS = """
WITH spans AS (
    SELECT fund_id, date_trunc('month', subscribed_at)::DATE AS first_month,
           date_trunc('month', unsubscribed_at)::DATE AS last_month
    FROM client_fund_subscriptions
    WHERE subscribed_at IS NOT NULL AND (unsubscribed_at < subscribed_at) IS NOT TRUE
),
months AS (SELECT DISTINCT fund_id, unnest([first_month, last_month]) AS month_start FROM spans)
SELECT fund_id, month_start, count(*) FILTER (first_month = month_start) AS started,
       count(*) FILTER (last_month = month_start) AS ended,
       count(*) FILTER (first_month <= month_start) - count(*) FILTER (last_month <= month_start)
           AS standing
FROM months JOIN spans USING (fund_id) WHERE month_start IS NOT NULL GROUP BY fund_id, month_start
"""

REPORT_RUN_MANIFEST = f"""
WITH {ACTIVE_SUBSCRIPTIONS_CTE}
SELECT (SELECT greatest(max(run_id), 0) FROM report_runs)
           + row_number() OVER (ORDER BY client_id, fund_id) AS run_id,
       DATE '2026-01-31' AS run_date, client_id, fund_id, 'COMPLETED' AS status,
       TIMESTAMP '2026-02-01 04:00:00' AS started_at,
       TIMESTAMP '2026-02-01 05:00:00' AS completed_at,
       {_REPORT_PATH_SQL} AS file_path, NULL::VARCHAR AS error_message, {_NOW} AS created_at
FROM active
"""

REPORT_CATCH_UP = f"""
WITH {ACTIVE_SUBSCRIPTIONS_CTE},
due AS (
    FROM active JOIN (SELECT DISTINCT run_date FROM report_runs)
        ON subscribed_at IS NULL OR run_date >= subscribed_at::DATE
)
SELECT run_date, client_id, fund_id, count(run_id) AS attempts,
       first(status ORDER BY run_id DESC) AS last_status, {_REPORT_PATH_SQL} AS file_path,
       last_status IS DISTINCT FROM 'PENDING' AS queued
FROM due LEFT JOIN report_runs USING (run_date, client_id, fund_id)
GROUP BY run_date, client_id, fund_id, fund_code HAVING count(*) FILTER (status = 'COMPLETED') = 0
"""

REPORTS_TO_REISSUE = f"""
WITH {FEED},
changes AS (
    SELECT instrument_id, price_date
    FROM winners w LEFT JOIN prices p USING (instrument_id, price_date)
    WHERE price_id IS NULL OR w.close_price <> p.close_price OR w.currency <> p.currency
)
SELECT run_date, client_id, r.fund_id, max(run_id) AS run_id,
       count(DISTINCT c.instrument_id) AS changed_prices
FROM report_runs r
JOIN positions p ON p.fund_id = r.fund_id AND position_date = run_date AND quantity <> 0
JOIN changes c ON c.instrument_id = p.instrument_id AND price_date = run_date
WHERE status = 'COMPLETED' GROUP BY ALL
"""

CLIENT_STATEMENTS = f"""
WITH {LINES}, {ACTIVE_SUBSCRIPTIONS_CTE}, {TIME_ZONES_CTE},
funds_that_day AS (
    SELECT fund_id, sum(nav_usd) AS nav_usd FROM lines WHERE position_date = '2026-01-31'
    GROUP BY ALL
),
clocks AS (
    SELECT name AS timezone, timezone(name, TIMESTAMPTZ '2026-02-01 06:00:00+00') AS local_time
    FROM zones
),
rated AS (
    SELECT *, if(preferred_currency = 'USD', 1, rate)::DECIMAL(28,8) AS to_usd
    FROM active LEFT JOIN funds_that_day USING (fund_id) LEFT JOIN clocks USING (timezone)
    LEFT JOIN fx_rates
        ON from_currency = preferred_currency AND to_currency = 'USD' AND rate_date = '2026-01-31'
)
SELECT client_id, fund_id, nav_usd, preferred_currency AS currency, {CONVERTED} AS nav_client,
       local_time
FROM rated
"""

CLIENT_REPORT_EXPORT = f"""
WITH {LINES}, {ACTIVE_SUBSCRIPTIONS_CTE},
funds_that_day AS (
    SELECT fund_id, count(*) AS line_count, sum(nav_usd) AS nav_usd,
           array_to_string(list(ticker ORDER BY nav_usd DESC, instrument_id)[:10], ',') AS tickers
    FROM lines WHERE position_date = '2026-01-31' GROUP BY fund_id
)
SELECT client_id, fund_id, email, client_name, report_template, fund_name, {_REPORT_PATH_SQL} AS file_path,
       coalesce(line_count, 0) AS line_count, nav_usd, tickers AS top_tickers
FROM (SELECT *, DATE '2026-01-31' AS run_date FROM active) LEFT JOIN funds_that_day USING (fund_id)
"""

LATEST_RUN_STATUS = f"""
SELECT run_date, client_id, fund_id, count(*) OVER report AS attempts, run_id, status,
       coalesce(bool_or(status = 'COMPLETED') OVER report, false) AS ever_completed,
       CASE WHEN status IN ('PENDING', 'RUNNING')
            THEN floor((epoch_us({_NOW}) - epoch_us(created_at)) / 1e6)::BIGINT END AS open_seconds
FROM report_runs
WINDOW report AS (PARTITION BY run_date, client_id, fund_id)
QUALIFY row_number() OVER (report ORDER BY created_at DESC NULLS LAST, run_id DESC) = 1
"""

RUN_DAILY_SUMMARY = """
WITH days AS (
    SELECT run_date, report_template, count(*) AS runs,
           count(*) FILTER (status = 'COMPLETED') AS completed,
           count(*) FILTER (status = 'FAILED') AS failed,
           count(*) FILTER (status IN ('PENDING', 'RUNNING')) AS still_open,
           list_sort(list((epoch_us(completed_at) - epoch_us(started_at)) / 1e6)
               FILTER (status = 'COMPLETED' AND completed_at >= started_at)) AS seconds
    FROM report_runs LEFT JOIN fund_clients USING (client_id) GROUP BY ALL
)
SELECT * EXCLUDE (seconds), runs - completed - failed - still_open AS other_status,
       completed / nullif(completed + failed, 0) AS success_rate,
       seconds[(50 * len(seconds) + 99) // 100] AS p50_seconds,
       seconds[(95 * len(seconds) + 99) // 100] AS p95_seconds
FROM days
"""

RUN_CONCURRENCY = """
WITH timed AS (FROM report_runs WHERE completed_at > started_at),
starts AS (SELECT started_at AS instant, count(*) AS starting FROM timed GROUP BY ALL),
loads AS (
    SELECT instant, starting, count(*) AS running
    FROM starts JOIN timed ON started_at <= instant AND instant < completed_at GROUP BY ALL
)
SELECT date_trunc('hour', instant) AS hour_start, sum(starting)::BIGINT AS runs_started,
       max(running) AS peak_load, first(instant ORDER BY running DESC, instant) AS peak_at
FROM loads GROUP BY ALL
"""

RUN_FAILURE_CAUSES = """
SELECT coalesce(nullif(regexp_replace(translate(
           trim(split_part(error_message, chr(10), 1), ' '),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[0-9]+', '#', 'g'), ''), '(none)') AS cause,
       count(*) AS runs, count(DISTINCT client_id) AS client_count,
       count(DISTINCT fund_id) AS fund_count, min(run_date) AS first_date,
       max(run_date) AS last_date, min(run_id) AS example_run_id
FROM report_runs WHERE status = 'FAILED' GROUP BY ALL
"""

REPORT_PATH_AUDIT = f"""
WITH done AS (
    SELECT r.*, {_REPORT_PATH_SQL} AS expected_path,
           count(DISTINCT (run_date, client_id, fund_id)) OVER (PARTITION BY file_path) AS claims
    FROM report_runs r JOIN funds USING (fund_id) WHERE status = 'COMPLETED'
)
SELECT run_id,
       CASE WHEN coalesce(file_path, '') = '' THEN 'MISSING'
            WHEN file_path <> expected_path THEN 'WRONG'
            WHEN claims > 1 THEN 'SHARED' END AS problem,
       file_path, expected_path
FROM done WHERE problem IS NOT NULL
"""

UNSOLICITED_REPORTS = """
SELECT run_date, client_id, fund_id, max(run_id) AS run_id,
       CASE WHEN subscription_id IS NULL THEN 'NEVER_SUBSCRIBED'
            WHEN run_date + 1 <= subscribed_at THEN 'BEFORE_START'
            WHEN run_date > unsubscribed_at THEN 'AFTER_END' END AS problem
FROM report_runs LEFT JOIN client_fund_subscriptions USING (client_id, fund_id)
WHERE status = 'COMPLETED' AND problem IS NOT NULL GROUP BY ALL
"""

KEYED_LOOKUPS = """
WITH failed AS (FROM report_runs WHERE status = 'FAILED')
SELECT 'runs_by_status' AS access_path, run_id AS row_key FROM failed
UNION
SELECT 'runs_by_client_date', r.run_id FROM report_runs r JOIN failed USING (client_id, run_date)
UNION
SELECT 'positions_by_fund_date', position_id
FROM positions p JOIN failed f ON f.fund_id = p.fund_id AND run_date = position_date
UNION
SELECT 'subscriptions_by_client', subscription_id
FROM client_fund_subscriptions JOIN failed USING (client_id) WHERE is_active = 1
UNION
SELECT 'rates_by_date_currency', fx_rate_id
FROM failed JOIN fund_clients USING (client_id)
JOIN fx_rates ON rate_date = run_date AND from_currency = preferred_currency
"""
