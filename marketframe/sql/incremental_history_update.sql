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
by_day AS (
  SELECT CAST(loaded_at AS DATE) AS load_date, *
  FROM deliveries
  WHERE adj_close IS NOT NULL AND NOT (coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false) OR coalesce(close <= 0, false) OR coalesce(adj_close <= 0, false) OR coalesce(high < low, false))
  QUALIFY row_number() OVER (
    PARTITION BY symbol, date, CAST(loaded_at AS DATE)
    ORDER BY loaded_at DESC, close DESC NULLS LAST, adj_close DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1
),
steps AS (
  SELECT *, row_number() OVER in_time = 1 AS is_new,
    open IS DISTINCT FROM lag(open) OVER in_time OR high IS DISTINCT FROM lag(high) OVER in_time
      OR low IS DISTINCT FROM lag(low) OVER in_time OR close IS DISTINCT FROM lag(close) OVER in_time
      OR adj_close IS DISTINCT FROM lag(adj_close) OVER in_time OR volume IS DISTINCT FROM lag(volume) OVER in_time AS differs
  FROM by_day
  WINDOW in_time AS (PARTITION BY symbol, date ORDER BY load_date)
)
SELECT load_date, symbol, min(date) AS from_date, count(*) FILTER (is_new) AS new_bars, count(*) FILTER (NOT is_new) AS changed_bars
FROM steps WHERE is_new OR differs
GROUP BY load_date, symbol
