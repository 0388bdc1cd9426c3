-- uses: prepare_panels
WITH n AS (SELECT market_id, count(DISTINCT (role, series)) AS n_series FROM prepare_panels GROUP BY market_id),
d AS (
    SELECT market_id, date, count(*) AS n_rows, count(level) AS n_values,
           bool_or(role = 'feature') AS has_f, bool_or(role = 'target') AS has_t
    FROM prepare_panels GROUP BY market_id, date
)
SELECT d.market_id, d.date, n.n_series FROM d JOIN n ON n.market_id = d.market_id
WHERE has_f AND has_t AND n_values = n.n_series AND n_rows = n.n_series
