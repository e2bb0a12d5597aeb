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
raw_trades AS (
  SELECT trade_id, upper(trim(symbol)) AS symbol, ts, price, qty, side, received_at
  FROM trades
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at, ts) = 1
),
valid AS (SELECT * FROM raw_trades WHERE price IS NOT NULL AND price > 0 AND qty > 0)
SELECT v.trade_id, v.symbol, v.ts, v.price, c.date AS close_date, c.close AS last_close,
  100 * (v.price / c.close - 1) AS change_pct
FROM valid v ASOF LEFT JOIN (SELECT * FROM clean WHERE close IS NOT NULL) c
  ON v.symbol = c.symbol AND CAST(v.ts AS DATE) > c.date
