WITH raw_trades AS (
  SELECT trade_id, upper(trim(symbol)) AS symbol, ts, price, qty, side, received_at
  FROM trades
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at, ts) = 1
),
valid AS (SELECT * FROM raw_trades WHERE price IS NOT NULL AND price > 0 AND qty > 0)
SELECT symbol, CAST(ts AS DATE) AS date,
  arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (ts, trade_id)) AS close, arg_max(price, (ts, trade_id)) AS adj_close,
  sum(qty) AS volume, count(*) AS trade_count
FROM valid GROUP BY symbol, CAST(ts AS DATE)
