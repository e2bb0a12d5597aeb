WITH late AS (
  SELECT trade_id, upper(trim(symbol)) AS symbol, ts, received_at,
    CAST(CAST(ts AS DATE) + INTERVAL 2 DAY AS TIMESTAMP) AS cutoff
  FROM trades
  WHERE received_at > CAST(CAST(ts AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)
    AND trade_id NOT IN (
      SELECT trade_id FROM trades
      WHERE received_at <= CAST(CAST(ts AS DATE) + INTERVAL 2 DAY AS TIMESTAMP) AND price > 0 AND qty > 0
    )
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at, ts) = 1
)
SELECT symbol, CAST(ts AS DATE) AS date,
  count(*) AS late_trades,
  min(received_at) AS first_received_at,
  max(received_at) AS last_received_at,
  avg(date_diff('microsecond', cutoff, received_at) / 3600000000.0) AS mean_hours_late,
  max(date_diff('microsecond', cutoff, received_at) / 3600000000.0) AS max_hours_late
FROM late
GROUP BY symbol, CAST(ts AS DATE)
