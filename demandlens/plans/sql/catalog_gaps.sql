WITH fed AS (SELECT series_id, count(*) AS rows FROM indicator_feed GROUP BY series_id)
SELECT series_id, 'uncatalogued' AS side, rows FROM fed WHERE series_id NOT IN (SELECT series_id FROM series_catalog)
UNION ALL
SELECT DISTINCT series_id, 'undelivered', CAST(0 AS BIGINT) FROM series_catalog WHERE series_id NOT IN (SELECT series_id FROM fed)
