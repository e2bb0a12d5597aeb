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
compared AS (
  SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous,
         max(close) OVER y AS year_max, min(close) OVER y AS year_min
  FROM clean WHERE close IS NOT NULL AND date <= DATE '2026-12-31'
  WINDOW y AS (PARTITION BY symbol ORDER BY date
               RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT k.asset_class, c.date, count(*) AS instruments,
       count(*) FILTER (c.close > c.previous) AS advancers,
       count(*) FILTER (c.close < c.previous) AS decliners,
       count(*) FILTER (c.close = c.previous) AS unchanged,
       avg(100 * (c.close / c.previous - 1)) AS mean_return_pct,
       count(*) FILTER (c.close > c.year_max) AS year_highs,
       count(*) FILTER (c.close < c.year_min) AS year_lows
FROM compared c JOIN catalog k ON k.symbol = c.symbol
WHERE c.previous IS NOT NULL
GROUP BY k.asset_class, c.date
