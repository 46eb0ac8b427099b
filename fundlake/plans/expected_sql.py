"""DuckDB reference queries that the tests compare with the store jobs' output."""

from fundlake.market.expected_sql import FEED
from fundlake.portfolio.expected_sql import LATEST, SNAPSHOTS
from fundlake.reporting.expected_sql import (
    ACTIVE_SUBSCRIPTIONS_CTE,
    REQUESTED_PAIRS_CTE,
)
from fundlake.schema import STORED, TableSpec
from fundlake.valuation.expected_sql import LINES, RESTATED_LINES

_RANGE_NAME_SQL = "if(year({0}) >= 2026, 'p_future', 'p' || greatest(year({0}), 2023))"

REBUILD_STORE = f"""
WITH {REQUESTED_PAIRS_CTE}, {SNAPSHOTS}
SELECT * FROM (VALUES
    ('fund_clients', (SELECT count(*) FROM fund_clients)),
    ('funds', (SELECT count(*) FROM funds)),
    ('client_fund_subscriptions', (SELECT count(*) FROM requested)),
    ('instruments', (SELECT count(*) FROM instruments)),
    ('positions', (SELECT count(*) FROM snapshots)),
    ('prices', (SELECT count(*) FROM prices JOIN instruments USING (instrument_id))),
    ('fx_rates', (SELECT count(*) FROM fx_rates)),
    ('benchmark_values', (SELECT count(*) FROM benchmark_values)),
    ('report_runs', (SELECT count(*) FROM requested)),
    ('v_daily_nav', (SELECT count(*) FROM snapshots JOIN prices USING (instrument_id)
                     WHERE price_date = position_date))
) counts(entity, row_count)
"""

FULL_REFRESH = "\nUNION ALL ".join(
    f"SELECT '{spec.name}' AS entity, count(*) AS row_count, "
    f"count(DISTINCT {spec.id_column}) AS distinct_ids, min({spec.id_column}) AS min_id, "
    f"max({spec.id_column}) AS max_id, "
    f"sum({spec.amount_column or 'NULL::INT'})::DECIMAL(38,8) AS amount_sum FROM {spec.name}"
    for spec in STORED
)

TABLE_SCAN = "SELECT * FROM positions"

APPEND_SELECT = f"""
WITH {ACTIVE_SUBSCRIPTIONS_CTE}
SELECT (SELECT greatest(max(run_id), 0) FROM report_runs)
           + row_number() OVER (ORDER BY client_id, fund_id) AS run_id,
       DATE '2026-01-31' AS run_date, client_id, fund_id, 'PENDING' AS status,
       NULL::TIMESTAMP AS started_at, NULL::TIMESTAMP AS completed_at, NULL::VARCHAR AS file_path,
       NULL::VARCHAR AS error_message, TIMESTAMP '2026-02-01 06:00:00' AS created_at
FROM active
"""

LOAD_MASTER_DATA = """
SELECT 'fund_clients' AS entity, row_number() OVER (ORDER BY client_id) AS new_id,
       client_code AS code, client_name AS name, preferred_currency AS currency,
       NULL::VARCHAR AS isin, 1 AS is_active, TIMESTAMP '2026-02-01 06:00:00' AS created_at
FROM fund_clients
UNION ALL
SELECT 'funds', row_number() OVER (ORDER BY fund_id), fund_code, fund_name, base_currency, isin,
       1, TIMESTAMP '2026-02-01 06:00:00'
FROM funds
UNION ALL
SELECT 'instruments', row_number() OVER (ORDER BY instrument_id), ticker, instrument_name,
       currency, NULL, 1, NULL
FROM instruments
"""

BRONZE_LAND = "\nUNION ALL ".join(
    f"SELECT '{spec.name}' AS entity, '{column}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER ({column} IS NULL) AS null_count FROM {spec.name}"
    for spec in STORED
    for column in spec.columns
)

RANGE_PARTITION_WRITE = f"""
WITH dated(entity, day, amount) AS (
    SELECT 'positions', position_date, quantity FROM positions
    UNION ALL SELECT 'prices', price_date, close_price FROM prices
)
SELECT entity, {_RANGE_NAME_SQL.format("day")} AS range_name, count(*) AS row_count,
       min(day) AS first_date, max(day) AS last_date, sum(amount) AS amount_sum
FROM dated GROUP BY ALL
"""

DATE_RANGE_SCAN = f"""
SELECT *, {_RANGE_NAME_SQL.format("position_date")} AS range_name
FROM positions WHERE position_date BETWEEN '2025-12-29' AND '2026-01-04'
"""

PRICE_FEED_QUARANTINE = f"""
WITH {FEED}
SELECT feed_id, reason, v.instrument_id, v.price_date, v.close_price, v.currency
FROM judged_feed LEFT JOIN valid_feed v USING (feed_id)
"""

PRICE_UPSERT = f"""
WITH {FEED}
SELECT *, 'KEPT' AS action FROM prices ANTI JOIN winners USING (instrument_id, price_date)
UNION ALL
SELECT price_id, instrument_id, price_date, w.close_price, w.currency, w.source,
       if(w.close_price = p.close_price AND w.currency = p.currency
          AND w.source IS NOT DISTINCT FROM p.source, 'KEPT', 'UPDATED')
FROM winners w JOIN prices p USING (instrument_id, price_date)
UNION ALL
SELECT (SELECT greatest(max(price_id), 0) FROM prices)
           + row_number() OVER (ORDER BY instrument_id, price_date),
       instrument_id, price_date, close_price, currency, source, 'INSERTED'
FROM winners ANTI JOIN prices USING (instrument_id, price_date)
"""

CHECKED_PRICE_LOAD = f"""
WITH {FEED},
good AS (
    SELECT feed_id FROM valid_feed ANTI JOIN prices USING (instrument_id, price_date)
    QUALIFY row_number() OVER (
        PARTITION BY instrument_id, price_date ORDER BY batch_id, feed_id) = 1
),
batches AS (
    SELECT batch_id, count(*) AS row_count,
           count(*) FILTER (feed_id NOT IN (FROM good)) AS bad_rows
    FROM judged_feed GROUP BY batch_id
),
judged AS (
    SELECT *, CASE sum(bad_rows) OVER (ORDER BY batch_id)
                  WHEN 0 THEN 'LOADED' WHEN bad_rows THEN 'FAILED' ELSE 'SKIPPED' END AS outcome
    FROM batches
)
SELECT *, if(outcome = 'LOADED', row_count, 0) AS rows_written FROM judged
"""

POSITIONS_ROLL_FORWARD = f"""
WITH {LATEST},
rolled AS (
    FROM positions
    UNION ALL SELECT * REPLACE (position_date + 1 AS position_date) FROM latest WHERE quantity <> 0
)
SELECT position_date,
       if((SELECT max(position_date) + 1 FROM positions) - position_date < 90, 'current', 'archive')
           AS store,
       count(*) AS row_count, count(DISTINCT fund_id) AS fund_count, sum(quantity) AS quantity_sum
FROM rolled GROUP BY position_date
"""

NAV_BACKFILL = f"""
WITH {LINES}
SELECT position_date, count(*) AS line_count, count(DISTINCT fund_id) AS fund_count,
       sum(nav_usd) AS nav_usd, if(position_date < '2025-12-01', 1, 2) AS load_run
FROM lines GROUP BY position_date
"""

NIGHTLY_CLOSE = f"""
WITH {RESTATED_LINES}, {ACTIVE_SUBSCRIPTIONS_CTE},
closes AS (
    SELECT p.fund_id, sum(nav_usd) AS nav_usd, count(*) FILTER (nav_usd IS NULL) AS unvalued
    FROM positions p LEFT JOIN restated_lines USING (position_id)
    WHERE p.position_date = '2026-01-31' AND p.fund_id IN (SELECT fund_id FROM funds)
    GROUP BY p.fund_id
)
SELECT *, (SELECT count(*) FROM active a WHERE a.fund_id = c.fund_id AND unvalued = 0)
    AS reports_queued
FROM closes c
"""

_NIGHTS = f"""{LINES}, {RESTATED_LINES}, {ACTIVE_SUBSCRIPTIONS_CTE},
owed AS (
    SELECT DISTINCT run_date, client_id, fund_id
    FROM (FROM active, (SELECT run_date FROM report_runs UNION SELECT DATE '2026-01-31'))
    ANTI JOIN (FROM report_runs WHERE status = 'COMPLETED') USING (run_date, client_id, fund_id)
    WHERE subscribed_at IS NULL OR subscribed_at::DATE <= run_date
),
ready AS (
    SELECT night, p.fund_id, p.position_date AS run_date, sum(nav_usd) AS nav_usd
    FROM (FROM positions, (VALUES (1), (2)) nights(night)) p
    LEFT JOIN (SELECT 1 AS night, position_id, nav_usd FROM lines
               UNION ALL SELECT 2, position_id, nav_usd FROM restated_lines)
        USING (night, position_id)
    GROUP BY ALL HAVING count(*) = count(nav_usd)
)"""

_NEW_RUN_ID = """if(nav_usd IS NULL, NULL, (SELECT greatest(max(run_id), 0) FROM report_runs)
    + row_number() OVER (ORDER BY night NULLS LAST, run_date, client_id, fund_id)) AS run_id"""

REPORTING_NIGHT = f"""
WITH {_NIGHTS}
SELECT run_date, client_id, fund_id, {_NEW_RUN_ID}, nav_usd
FROM owed LEFT JOIN (FROM ready WHERE night = 2) USING (fund_id, run_date)
"""

REPORTING_CYCLE = f"""
WITH {_NIGHTS}
SELECT run_date, client_id, fund_id, night, {_NEW_RUN_ID}, nav_usd
FROM owed
LEFT JOIN (SELECT DISTINCT ON (fund_id, run_date) * FROM ready ORDER BY night)
    USING (fund_id, run_date)
"""

PUBLISH_CATALOG = f"""
WITH {LINES}
SELECT 'v_daily_nav' AS entity, position_date AS business_date, count(*) AS row_count,
       sum(nav_usd)::DECIMAL(38,8) AS amount_sum
FROM lines GROUP BY ALL
""" + "\n".join(
    f"UNION ALL SELECT '{spec.name.removeprefix('fund_')}', {spec.date_column or 'NULL::DATE'}, "
    f"count(*), sum({spec.amount_column or 'NULL::INT'})::DECIMAL(38,8) "
    f"FROM {spec.name} GROUP BY ALL HAVING count(*) > 0"
    for spec in STORED
)


def _build_validation_cte(spec: TableSpec) -> str:
    missing_conditions = [
        f"coalesce({f.name}::VARCHAR, '') = ''" for f in spec.fields if f.required
    ]
    oversize_conditions = [
        f"strlen({f.name}) > {f.max_bytes}" for f in spec.fields if f.max_bytes
    ]
    oversize_conditions += [
        f"{f.name} NOT BETWEEN -9 AND 9" for f in spec.fields if f.name == "is_active"
    ]
    orphan_conditions = [
        f"{f.name} NOT IN (SELECT row_key FROM judged_{f.parent} WHERE reason IS NULL)"
        for f in spec.fields
        if f.parent
    ]
    unique_key = ", ".join(spec.unique or [spec.id_column])
    return f"""judged_{spec.name} AS (
    SELECT '{spec.name}' AS entity, {spec.id_column} AS row_key, coalesce(fault, if(
        row_number() OVER (PARTITION BY fault, {unique_key} ORDER BY {spec.id_column}) > 1,
        'REPEATED', NULL)) AS reason
    FROM (SELECT *, CASE WHEN {" OR ".join(missing_conditions)} THEN 'REQUIRED'
                         WHEN {" OR ".join(oversize_conditions) or "false"} THEN 'SIZE'
                         WHEN {" OR ".join(orphan_conditions) or "false"} THEN 'PARENT' END AS fault
          FROM {spec.name})
)"""


CURATE_STORE = (
    f"WITH {', '.join(map(_build_validation_cte, STORED))}\n"
    + " UNION ALL ".join(f"SELECT * FROM judged_{spec.name}" for spec in STORED)
)
