WITH deliveries AS (
  SELECT trim(symbol) AS symbol, bar_date AS date,
    CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE open END AS open,
    CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high,
    CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low,
    CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE close END AS close,
    CASE WHEN lower(CAST(adj_close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE adj_close END AS adj_close,
    CASE WHEN lower(CAST(volume AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE volume END AS volume,
    loaded_at
  FROM daily_bars
),
clean AS (
  SELECT symbol, date, open, high, low, close, adj_close, volume, loaded_at
  FROM deliveries
  WHERE adj_close IS NOT NULL AND NOT (coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false) OR coalesce(close <= 0, false) OR coalesce(adj_close <= 0, false) OR coalesce(high < low, false))
  QUALIFY row_number() OVER (
    PARTITION BY symbol, date
    ORDER BY loaded_at DESC, close DESC NULLS LAST, adj_close DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1
),
bounded AS (SELECT * FROM clean WHERE date <= DATE '2026-12-31'),
spine AS (
  SELECT symbol, CAST(unnest(generate_series(min(date), DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS date
  FROM bounded GROUP BY symbol
),
history AS (
  SELECT s.symbol, s.date,
    last_value(b.open IGNORE NULLS) OVER w AS open,
    last_value(b.high IGNORE NULLS) OVER w AS high,
    last_value(b.low IGNORE NULLS) OVER w AS low,
    last_value(b.close IGNORE NULLS) OVER w AS close,
    last_value(b.adj_close IGNORE NULLS) OVER w AS adj_close,
    last_value(b.volume IGNORE NULLS) OVER w AS volume,
    b.symbol IS NULL AS is_filled
  FROM spine s LEFT JOIN bounded b ON s.symbol = b.symbol AND s.date = b.date
  WINDOW w AS (PARTITION BY s.symbol ORDER BY s.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
raw AS (SELECT symbol, date, 100 * (close / nullif(first_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1) AS r FROM history)
SELECT symbol, date, coalesce(last_value(r IGNORE NULLS) OVER cum, 0.0) AS others_cr FROM raw
WINDOW cum AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
