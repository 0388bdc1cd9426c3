-- uses: clean_observations, demand_targets
-- Observations without a market go to the owners of their series. Then grid per market and role,
-- percent change on forward-filled levels, trim.
WITH obs AS (SELECT * FROM clean_observations WHERE obs_ts >= TIMESTAMP '2015-01-01'),
owners AS (SELECT DISTINCT series_id, market_id FROM obs WHERE market_id IS NOT NULL),
placed AS (
    SELECT coalesce(o.market_id, w.market_id) AS market_id, o.series_id AS series, o.value,
           coalesce(o.frequency, '') AS frequency, CAST(date_trunc('month', o.obs_ts) AS DATE) AS m
    FROM obs o LEFT JOIN owners w ON o.market_id IS NULL AND w.series_id = o.series_id
),
cells AS (
    SELECT market_id, series, CAST(m + to_months(CAST(k AS INTEGER)) AS DATE) AS date, avg(value) AS level
    FROM placed, range(3) AS t(k) WHERE k = 0 OR frequency = 'Quarterly' GROUP BY ALL
),
own AS (SELECT * FROM cells WHERE market_id IS NOT NULL),
shared AS (SELECT series, date, level FROM cells WHERE market_id IS NULL),
markets AS (SELECT market_id FROM own UNION SELECT market_id FROM demand_targets),
fdates AS (
    SELECT DISTINCT market_id, date FROM own
    UNION SELECT m.market_id, s.date FROM markets m, (SELECT DISTINCT date FROM shared) s
),
fseries AS (
    SELECT DISTINCT market_id, series, FALSE AS is_shared FROM own
    UNION SELECT m.market_id, s.series, TRUE FROM markets m, (SELECT DISTINCT series FROM shared) s
),
frows AS (
    SELECT s.market_id, 'feature' AS role, s.series, d.date, CASE WHEN s.is_shared THEN sh.level ELSE o.level END AS level
    FROM fseries s JOIN fdates d ON d.market_id = s.market_id
    LEFT JOIN own o ON NOT s.is_shared AND o.market_id = s.market_id AND o.series = s.series AND o.date = d.date
    LEFT JOIN shared sh ON s.is_shared AND sh.series = s.series AND sh.date = d.date
),
tdates AS (SELECT DISTINCT market_id, date FROM demand_targets),
tseries AS (SELECT DISTINCT market_id, target AS series FROM demand_targets),
trows AS (
    SELECT s.market_id, 'target' AS role, s.series, d.date, t.value AS level
    FROM tseries s JOIN tdates d ON d.market_id = s.market_id
    LEFT JOIN demand_targets t ON t.market_id = s.market_id AND t.target = s.series AND t.date = d.date
),
allrows AS (SELECT * FROM frows UNION ALL SELECT * FROM trows),
ff AS (
    SELECT *, last_value(level IGNORE NULLS) OVER (PARTITION BY market_id, role, series ORDER BY date
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x
    FROM allrows
),
pc AS (SELECT *, lag(x) OVER (PARTITION BY market_id, role, series ORDER BY date) AS p FROM ff),
pcts AS (
    SELECT market_id, role, series, date, level,
           CASE WHEN x IS NULL OR p IS NULL OR p = 0 THEN NULL ELSE 100 * (x / p - 1) END AS pct
    FROM pc
),
fspan AS (SELECT market_id, min(date) AS fmin, max(date) AS fmax FROM fdates GROUP BY market_id),
tspan AS (SELECT market_id, min(date) AS tmin, max(date) AS tmax FROM tdates GROUP BY market_id),
span AS (
    SELECT f.market_id, greatest(fmin, tmin) AS lo, least(fmax, tmax) AS hi, tmin IS NOT NULL AS has_t
    FROM fspan f LEFT JOIN tspan t ON t.market_id = f.market_id
),
trimmed AS (
    SELECT p.*, s.has_t FROM pcts p JOIN span s ON s.market_id = p.market_id
    WHERE NOT s.has_t OR p.date BETWEEN s.lo AND s.hi
)
SELECT market_id, role, series, date, level, pct FROM trimmed
UNION ALL
SELECT s.market_id, 'target', n.target, d.date, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM span s JOIN fdates d ON d.market_id = s.market_id, (SELECT DISTINCT target FROM target_defs) n
WHERE NOT s.has_t
