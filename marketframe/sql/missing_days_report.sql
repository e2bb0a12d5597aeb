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
days AS (
  SELECT symbol, CAST(unnest(generate_series(min(date), DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS date
  FROM bounded GROUP BY symbol
),
marked AS (
  SELECT d.symbol, d.date, b.date IS NOT NULL AS has_bar, isodow(d.date) >= 6 AS weekend
  FROM days d LEFT JOIN bounded b ON d.symbol = b.symbol AND d.date = b.date
)
SELECT symbol,
  min(date) FILTER (WHERE has_bar) AS first_date,
  max(date) FILTER (WHERE has_bar) AS last_date,
  CAST(count(*) AS INTEGER) AS calendar_days,
  CAST(count(*) FILTER (WHERE has_bar) AS INTEGER) AS bar_days,
  CAST(count(*) FILTER (WHERE NOT has_bar AND NOT weekend) AS INTEGER) AS missing_weekdays,
  CAST(count(*) FILTER (WHERE NOT has_bar AND weekend) AS INTEGER) AS missing_weekend_days,
  CAST(DATE '2026-12-31' - max(date) FILTER (WHERE has_bar) AS INTEGER) AS stale_days
FROM marked GROUP BY symbol
