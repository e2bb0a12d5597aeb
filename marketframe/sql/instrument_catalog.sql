WITH tokens AS (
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
)
SELECT * FROM catalog
