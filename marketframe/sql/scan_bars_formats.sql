WITH csv_lines AS (
  SELECT line_id, regexp_extract_all(',' || line, ',("[^"]*"|[^",]*)', 1) AS f
  FROM bar_files
  WHERE format = 'csv' AND regexp_full_match(',' || line, '(,("[^"]*"|[^",]*)){9}')
    AND line <> 'symbol,bar_date,open,high,low,close,adj_close,volume,loaded_at'
),
fields AS (
  SELECT line_id, trim(f[1], chr(34)) AS symbol, trim(f[2], chr(34)) AS bar_date, trim(f[3], chr(34)) AS open, trim(f[4], chr(34)) AS high, trim(f[5], chr(34)) AS low, trim(f[6], chr(34)) AS close, trim(f[7], chr(34)) AS adj_close, trim(f[8], chr(34)) AS volume, trim(f[9], chr(34)) AS loaded_at FROM csv_lines
  UNION ALL
  SELECT line_id, line ->> '$.symbol', line ->> '$.bar_date', line ->> '$.open', line ->> '$.high', line ->> '$.low', line ->> '$.close', line ->> '$.adj_close', line ->> '$.volume', line ->> '$.loaded_at'
  FROM bar_files WHERE format = 'json' AND json_valid(line)
),
typed AS (
  SELECT line_id, nullif(symbol, '') AS symbol, TRY_CAST(bar_date AS DATE) AS bar_date,
    CASE WHEN open NOT IN ('', 'null', 'NaN') THEN TRY_CAST(open AS DOUBLE) END AS open, CASE WHEN high NOT IN ('', 'null', 'NaN') THEN TRY_CAST(high AS DOUBLE) END AS high, CASE WHEN low NOT IN ('', 'null', 'NaN') THEN TRY_CAST(low AS DOUBLE) END AS low, CASE WHEN close NOT IN ('', 'null', 'NaN') THEN TRY_CAST(close AS DOUBLE) END AS close, CASE WHEN adj_close NOT IN ('', 'null', 'NaN') THEN TRY_CAST(adj_close AS DOUBLE) END AS adj_close, CASE WHEN volume NOT IN ('', 'null', 'NaN') THEN TRY_CAST(volume AS DOUBLE) END AS volume,
    CASE WHEN length(loaded_at) = 19 THEN TRY_CAST(replace(loaded_at, 'T', ' ') AS TIMESTAMP) END AS loaded_at
  FROM fields
  WHERE (open IS NULL OR open IN ('', 'null', 'NaN') OR TRY_CAST(open AS DOUBLE) IS NOT NULL) AND (high IS NULL OR high IN ('', 'null', 'NaN') OR TRY_CAST(high AS DOUBLE) IS NOT NULL) AND (low IS NULL OR low IN ('', 'null', 'NaN') OR TRY_CAST(low AS DOUBLE) IS NOT NULL) AND (close IS NULL OR close IN ('', 'null', 'NaN') OR TRY_CAST(close AS DOUBLE) IS NOT NULL) AND (adj_close IS NULL OR adj_close IN ('', 'null', 'NaN') OR TRY_CAST(adj_close AS DOUBLE) IS NOT NULL) AND (volume IS NULL OR volume IN ('', 'null', 'NaN') OR TRY_CAST(volume AS DOUBLE) IS NOT NULL)
),
landed AS (
  SELECT DISTINCT symbol, bar_date, CASE WHEN lower(CAST(open AS VARCHAR)) NOT LIKE '%nan%' THEN open END AS open, CASE WHEN lower(CAST(high AS VARCHAR)) NOT LIKE '%nan%' THEN high END AS high, CASE WHEN lower(CAST(low AS VARCHAR)) NOT LIKE '%nan%' THEN low END AS low, CASE WHEN lower(CAST(close AS VARCHAR)) NOT LIKE '%nan%' THEN close END AS close, CASE WHEN lower(CAST(adj_close AS VARCHAR)) NOT LIKE '%nan%' THEN adj_close END AS adj_close, CASE WHEN lower(CAST(volume AS VARCHAR)) NOT LIKE '%nan%' THEN volume END AS volume, loaded_at
  FROM daily_bars
)
SELECT t.*, l.symbol IS NOT NULL AS in_parquet
FROM typed t LEFT JOIN landed l
  ON t.symbol IS NOT DISTINCT FROM l.symbol AND t.bar_date IS NOT DISTINCT FROM l.bar_date AND t.open IS NOT DISTINCT FROM l.open AND t.high IS NOT DISTINCT FROM l.high AND t.low IS NOT DISTINCT FROM l.low AND t.close IS NOT DISTINCT FROM l.close AND t.adj_close IS NOT DISTINCT FROM l.adj_close AND t.volume IS NOT DISTINCT FROM l.volume AND t.loaded_at IS NOT DISTINCT FROM l.loaded_at
WHERE t.symbol IS NOT NULL AND t.bar_date IS NOT NULL AND t.loaded_at IS NOT NULL
