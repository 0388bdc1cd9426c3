-- uses: prepare_panels
WITH f AS (SELECT market_id, series, date, pct AS value FROM prepare_panels WHERE role = 'feature'),
m AS (SELECT market_id, series, median(value) AS med FROM f GROUP BY market_id, series)
SELECT f.market_id, f.series, f.date, coalesce(f.value, m.med) AS value
FROM f JOIN m ON m.market_id = f.market_id AND m.series = f.series WHERE m.med IS NOT NULL
