SELECT CAST(unnest(generate_series(min(bar_date), DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS date
FROM daily_bars HAVING min(bar_date) <= DATE '2026-12-31'
