-- Instruments whose newest bar date stood still for five days of deliveries.
WITH moments AS (
    SELECT trim(symbol) AS symbol, loaded_at, max(bar_date) AS bar_date
    FROM daily_bars
    WHERE adj_close IS NOT NULL AND adj_close::VARCHAR NOT ILIKE '%nan%'
    GROUP BY ALL
),
newest AS (
    SELECT symbol, loaded_at, max(bar_date) OVER (PARTITION BY symbol ORDER BY loaded_at) AS last_date FROM moments
),
rises AS (
    SELECT symbol, last_date, min(loaded_at) AS silent_since FROM newest GROUP BY ALL
)
SELECT
    r.symbol,
    r.silent_since::TIMESTAMP AS silent_since,
    r.last_date,
    (r.silent_since + INTERVAL 5 DAY)::TIMESTAMP AS alert_at
FROM rises r
WHERE r.silent_since + INTERVAL 5 DAY < TIMESTAMP '2027-01-01'
  AND r.silent_since + INTERVAL 5 DAY < (SELECT max(loaded_at) FROM daily_bars)
  AND NOT EXISTS (
      SELECT 1 FROM rises n
      WHERE n.symbol = r.symbol AND n.silent_since > r.silent_since AND n.silent_since <= r.silent_since + INTERVAL 5 DAY
  )
