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
tokens AS (
  SELECT list_id, lower(trim(asset_class)) AS asset_class, published_at,
         upper(trim(t.token)) AS symbol, t.pos
  FROM ticker_lists,
       LATERAL (SELECT unnest(string_split_regex(trim(tickers), '\s+')) AS token,
                       generate_subscripts(string_split_regex(trim(tickers), '\s+'), 1) AS pos) t
),
firsts AS (
  SELECT * FROM tokens WHERE symbol <> ''
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY published_at, list_id, pos) = 1
),
catalog AS (
  SELECT symbol, asset_class,
         CAST(row_number() OVER (ORDER BY published_at, list_id, pos) - 1 AS INTEGER) AS position,
         list_id, published_at AS listed_at
  FROM firsts
),
levels AS (
  SELECT DISTINCT series_code, CAST(obs_date AS DATE) AS date, close AS level
  FROM macro_bars WHERE close IS NOT NULL AND lower(CAST(close AS VARCHAR)) NOT LIKE '%nan%'
),
moves AS (
  SELECT series_code, date, lag(date) OVER w AS since, level / lag(level) OVER w - 1 AS m
  FROM levels WINDOW w AS (PARTITION BY series_code ORDER BY date)
),
pairs AS (
  SELECT a.symbol, v.series_code, v.date, v.m, a.close / b.close - 1 AS c
  FROM moves v JOIN history a ON a.date = v.date
       JOIN history b ON b.symbol = a.symbol AND b.date = v.since
       JOIN catalog k ON k.symbol = a.symbol AND k.asset_class = 'crypto'
  WHERE a.close IS NOT NULL AND b.close IS NOT NULL
),
windows AS (
  SELECT symbol, series_code, date, list(c) OVER w AS cs, list(m) OVER w AS ms
  FROM pairs
  WINDOW w AS (PARTITION BY symbol, series_code ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
),
sums AS (
  SELECT symbol, series_code, date,
         list_min(cs) < list_max(cs) AND list_min(ms) < list_max(ms) AS moving,
         list_transform(cs, lambda x: x - list_avg(cs)) AS dc,
         list_transform(ms, lambda x: x - list_avg(ms)) AS dm
  FROM windows WHERE len(cs) = 60
)
SELECT symbol, series_code, date,
       CASE WHEN moving THEN list_dot_product(dc, dm)
            / sqrt(list_dot_product(dc, dc) * list_dot_product(dm, dm)) END AS correlation,
       CASE WHEN moving THEN list_dot_product(dc, dm) / list_dot_product(dm, dm) END AS beta
FROM sums
