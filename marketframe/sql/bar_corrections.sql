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
distinct_rows AS (SELECT DISTINCT * FROM deliveries),
per_day AS (
  SELECT symbol, date, count(*) AS deliveries,
    count(DISTINCT (open, high, low, close, adj_close, volume)) AS variants,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    arg_min_null(close, (loaded_at, -coalesce(close, -'infinity'::DOUBLE))) AS first_close
  FROM distinct_rows GROUP BY symbol, date
)
SELECT p.symbol, p.date, p.deliveries, p.first_loaded_at, p.last_loaded_at, p.first_close, c.close AS kept_close
FROM per_day p LEFT JOIN clean c ON p.symbol = c.symbol AND p.date = c.date
WHERE p.variants > 1
