WITH raw_trades AS (
  SELECT trade_id, upper(trim(symbol)) AS symbol, ts, price, qty, side, received_at
  FROM trades
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at, ts) = 1
),
valid AS (SELECT * FROM raw_trades WHERE price IS NOT NULL AND price > 0 AND qty > 0),
tagged AS (
  SELECT *, CASE
    WHEN price IS NULL THEN 'missing_price'
    WHEN price <= 0 THEN 'bad_price'
    WHEN qty <= 0 THEN 'zero_qty'
    WHEN side IS NULL THEN 'missing_side'
    WHEN received_at > CAST(CAST(ts AS DATE) + INTERVAL 2 DAY AS TIMESTAMP) THEN 'late'
  END AS reason
  FROM raw_trades
)
SELECT trade_id, symbol, ts, price, qty, received_at, reason FROM tagged WHERE reason IS NOT NULL
