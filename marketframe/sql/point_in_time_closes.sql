-- Every valid delivery holds from the evening it was known until the next delivery of the same bar.
WITH priced AS (
    SELECT DISTINCT
        trim(symbol) AS symbol,
        bar_date,
        loaded_at,
        CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE open END AS open,
        CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high,
        CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low,
        CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE close END AS close,
        CASE WHEN lower(CAST(adj_close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE adj_close END AS adj_close
    FROM daily_bars
),
valid AS (
    SELECT symbol, bar_date, close, loaded_at, greatest(bar_date, CAST(loaded_at AS DATE)) AS known
    FROM priced
    WHERE adj_close > 0 AND coalesce(open > 0, true) AND coalesce(high > 0, true) AND coalesce(low > 0, true)
      AND coalesce(close > 0, true) AND coalesce(high >= low, true)
),
versions AS (
    SELECT symbol, bar_date, known, close
    FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY symbol, bar_date, known ORDER BY loaded_at DESC, close DESC NULLS LAST
    ) = 1
),
spans AS (
    SELECT *, lead(known) OVER bar AS replaced, last_value(close) OVER (
        PARTITION BY symbol, bar_date ORDER BY known ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    ) AS final_close
    FROM versions
    WINDOW bar AS (PARTITION BY symbol, bar_date ORDER BY known)
),
days AS (
    SELECT CAST(unnest(generate_series(min(bar_date), DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS date FROM daily_bars
),
latest AS (
    SELECT s.symbol, d.date, max(s.bar_date) AS bar_date
    FROM days d
    JOIN spans s ON s.known <= d.date AND (s.replaced IS NULL OR s.replaced > d.date)
    WHERE s.close IS NOT NULL
    GROUP BY ALL
)
SELECT l.symbol, l.date, l.bar_date, s.close AS known_close, s.final_close
FROM latest l
JOIN spans s ON s.symbol = l.symbol AND s.bar_date = l.bar_date
    AND s.known <= l.date AND (s.replaced IS NULL OR s.replaced > l.date)
