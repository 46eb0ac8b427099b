"""Reference DuckDB queries for the market data jobs. Tests compare job output against them."""

# Shared common table expressions.

FEED = r"""
typed_feed AS (
    SELECT DISTINCT m.*, i.instrument_id,
        CASE WHEN regexp_full_match(price_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND price_date >= '0001' THEN TRY_CAST(price_date AS DATE) END AS typed_date,
        CASE WHEN regexp_full_match(close_price, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(regexp_extract(close_price, '-?[0-9]+(\.[0-9]{1,7})?')
                           AS DECIMAL(18,6)) END AS typed_close
    FROM price_feed m LEFT JOIN instruments i USING (ticker)
),
judged_feed AS (
    SELECT *, CASE WHEN instrument_id IS NULL THEN 'ticker'
                   WHEN typed_date IS NULL THEN 'price_date'
                   WHEN typed_close IS NULL THEN 'close_price'
                   WHEN coalesce(strlen(currency), 0) NOT BETWEEN 1 AND 3 THEN 'currency'
                   WHEN strlen(source) > 50 THEN 'source' END AS reason
    FROM typed_feed
),
valid_feed AS (
    SELECT feed_id, batch_id, published_at, instrument_id, typed_date AS price_date,
           typed_close AS close_price, currency, nullif(source, '') AS source
    FROM judged_feed WHERE reason IS NULL
),
winners AS (
    SELECT * FROM valid_feed
    QUALIFY row_number() OVER (
        PARTITION BY instrument_id, price_date ORDER BY published_at DESC, feed_id DESC) = 1
),
merged_prices AS (
    SELECT instrument_id, price_date, close_price, currency FROM winners
    UNION ALL
    SELECT instrument_id, price_date, close_price, currency
    FROM prices ANTI JOIN winners USING (instrument_id, price_date)
)"""

INSTRUMENT_RETURNS = """
instrument_returns AS (
    SELECT a.instrument_id, a.price_date, a.close_price / b.close_price - 1 AS r
    FROM prices a
    JOIN prices b ON b.instrument_id = a.instrument_id AND b.price_date = a.price_date - 1
    WHERE a.currency = b.currency AND a.close_price > 0 AND b.close_price > 0
)"""

CHAINS = """
quoted AS (
    SELECT rate_date, from_currency AS a, to_currency AS b, rate::DOUBLE AS rate
    FROM fx_rates WHERE rate > 0
),
steps AS (
    SELECT * FROM quoted
    UNION ALL
    SELECT rate_date, b, a, 1 / rate FROM quoted q
    WHERE NOT EXISTS (FROM quoted r WHERE r.rate_date = q.rate_date AND r.a = q.b AND r.b = q.a)
),
walks AS (
    SELECT rate_date, [a, b] AS codes, rate FROM steps WHERE b = 'USD' AND a <> b
    UNION ALL
    SELECT w.rate_date, list_prepend(s.a, w.codes), s.rate * w.rate
    FROM walks w JOIN steps s ON s.rate_date = w.rate_date AND s.b = w.codes[1]
    WHERE NOT list_contains(w.codes, s.a)
),
best_chains AS (
    SELECT * FROM walks
    QUALIFY row_number() OVER (PARTITION BY rate_date, codes[1] ORDER BY len(codes), codes) = 1
)"""

# One statement per job.

PRICE_GAPS = """
WITH days AS (SELECT DISTINCT price_date FROM prices),
firsts AS (SELECT instrument_id, min(price_date) AS first_date FROM prices GROUP BY ALL),
grid AS (
    SELECT f.instrument_id, d.price_date, p.price_id,
           count(p.price_id) OVER (PARTITION BY f.instrument_id ORDER BY d.price_date) AS seen
    FROM firsts f
    JOIN days d ON d.price_date >= f.first_date
    LEFT JOIN prices p ON p.instrument_id = f.instrument_id AND p.price_date = d.price_date
),
gaps AS (
    SELECT instrument_id, min(price_date) AS gap_start, max(price_date) AS gap_end,
           count(*) AS missing_days
    FROM grid WHERE price_id IS NULL GROUP BY instrument_id, seen
)
SELECT g.*, gap_end = (SELECT max(price_date) FROM days) AS still_open,
       (SELECT count(*) FROM positions p WHERE p.instrument_id = g.instrument_id
           AND p.position_date BETWEEN gap_start AND gap_end) AS positions_hit
FROM gaps g
"""

STALE_PRICES = """
WITH numbered AS (
    SELECT p.*, row_number() OVER (PARTITION BY instrument_id ORDER BY price_date)
        - row_number() OVER (PARTITION BY instrument_id, close_price, p.currency
                             ORDER BY price_date) AS run
    FROM prices p JOIN instruments USING (instrument_id)
    WHERE asset_class IS DISTINCT FROM 'CASH'
)
SELECT instrument_id, min(price_date) AS first_date, max(price_date) AS last_date,
       count(*) AS price_count, close_price, currency
FROM numbered GROUP BY instrument_id, close_price, currency, run HAVING count(*) >= 5
"""

PRICE_OUTLIERS = """
WITH around AS (
    SELECT p.price_id, p.instrument_id, p.price_date, p.close_price,
           list_sort(list(n.close_price))[(count(n.price_id) + 1) // 2] AS median_close,
           count(n.price_id) AS neighbour_count
    FROM prices p
    LEFT JOIN prices n ON n.instrument_id = p.instrument_id AND n.currency = p.currency
        AND n.price_date BETWEEN p.price_date - 3 AND p.price_date + 3 AND n.close_price > 0
    GROUP BY ALL
)
SELECT *, CASE WHEN close_price <= 0 THEN 'NOT_POSITIVE' ELSE 'JUMP' END AS problem
FROM around
WHERE close_price <= 0 OR neighbour_count >= 3
    AND abs(close_price::DECIMAL(30,6) - median_close) > 0.25 * median_close::DECIMAL(30,6)
"""

MONTHLY_PRICE_BARS = """
WITH bars AS (
    SELECT instrument_id, currency, date_trunc('month', price_date)::DATE AS month_start,
           first(close_price ORDER BY price_date) AS first_close, max(close_price) AS high_close,
           min(close_price) AS low_close, last(close_price ORDER BY price_date) AS last_close,
           count(*) AS price_count
    FROM prices WHERE close_price > 0 GROUP BY ALL
)
SELECT b.*, b.last_close / e.last_close AS growth
FROM bars b LEFT JOIN bars e ON e.instrument_id = b.instrument_id AND e.currency = b.currency
    AND e.month_start = b.month_start - INTERVAL 1 MONTH
"""

ROLLING_VOLATILITY = f"""
WITH {INSTRUMENT_RETURNS}
SELECT d.instrument_id, d.price_date, count(*) AS return_count,
       CASE WHEN count(*) >= 20 THEN stddev_samp(w.r) * sqrt(365) END AS volatility
FROM instrument_returns d
JOIN instrument_returns w ON w.instrument_id = d.instrument_id
    AND w.price_date BETWEEN d.price_date - 29 AND d.price_date
GROUP BY d.instrument_id, d.price_date
"""

SOURCE_PRICE_SPREAD = f"""
WITH {FEED},
newest AS (
    SELECT * FROM valid_feed WHERE source IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instrument_id, price_date, currency, source
                               ORDER BY published_at DESC, feed_id DESC) = 1
)
SELECT instrument_id, price_date, currency, count(*) AS source_count,
       min(close_price) AS low_close, max(close_price) AS high_close,
       list_sort(list(close_price))[(count(*) + 1) // 2] AS consensus_close
FROM newest GROUP BY ALL HAVING count(*) >= 2
"""

SOURCE_SCORECARD = f"""
WITH {FEED}
SELECT source, published_at::DATE AS published_date, count(*) AS messages,
       sum(copies - 1)::BIGINT AS repeats, count(reason) AS invalid,
       count(*) FILTER (reason IS NULL AND typed_date < published_at::DATE - 1) AS backdated,
       count(*) FILTER (reason IS NULL AND feed_id NOT IN (SELECT feed_id FROM winners))
           AS superseded
FROM judged_feed
JOIN (SELECT feed_id, count(*) AS copies FROM price_feed GROUP BY ALL) USING (feed_id)
GROUP BY source, published_date
"""

FX_RATE_CHAINS = f"""
WITH RECURSIVE {CHAINS}
SELECT price_id, (len(codes) - 1)::INT AS hops, array_to_string(codes, '>') AS chain,
       rate AS fx_to_usd, close_price * rate AS close_usd
FROM prices p LEFT JOIN best_chains ON rate_date = price_date AND codes[1] = currency
WHERE currency <> 'USD' AND NOT EXISTS (
    FROM quoted q WHERE q.rate_date = p.price_date AND q.a = p.currency AND q.b = 'USD')
"""

MISSING_PRICE_ESTIMATE = f"""
WITH {INSTRUMENT_RETURNS},
clipped AS (
    SELECT instrument_id, price_date, asset_class, exchange, greatest(-0.1, least(0.1, r)) AS r
    FROM instrument_returns JOIN instruments USING (instrument_id)
),
moved AS (SELECT *, avg(r) OVER (PARTITION BY asset_class, exchange, price_date) AS m FROM clipped),
moves AS (SELECT asset_class, exchange, price_date, avg(r) AS m FROM clipped GROUP BY ALL),
betas AS (
    SELECT instrument_id, asset_class, exchange, sum(r * m) / sum(m * m) AS beta
    FROM moved GROUP BY ALL HAVING count(*) >= 20 AND sum(m * m) > 0
)
SELECT b.instrument_id, v.price_date, beta, close_price * (1 + beta * m) AS estimated_close,
       currency
FROM betas b
JOIN moves v ON v.asset_class IS NOT DISTINCT FROM b.asset_class
    AND v.exchange IS NOT DISTINCT FROM b.exchange
JOIN prices p ON p.instrument_id = b.instrument_id AND p.price_date = v.price_date - 1
WHERE close_price > 0 AND NOT EXISTS (
    FROM prices q WHERE q.instrument_id = b.instrument_id AND q.price_date = v.price_date)
"""
