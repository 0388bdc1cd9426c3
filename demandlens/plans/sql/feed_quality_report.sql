-- Delivery problems per series, copies collapsed by obs_id.
WITH ids AS (
    SELECT obs_id, count(*) AS n, any_value(series_id) AS series_id, any_value(obs_ts) AS obs_ts,
           any_value(loaded_at) AS loaded_at, any_value(value) AS value, any_value(frequency) AS frequency,
           any_value(dataset) AS dataset, any_value(field) AS field
    FROM indicator_feed GROUP BY obs_id
)
SELECT series_id, sum(n) AS rows, sum(n) - count(*) AS copies,
       count(*) FILTER (WHERE dataset = 'historical' AND field = 'px_last')
         - count(DISTINCT obs_ts) FILTER (WHERE dataset = 'historical' AND field = 'px_last') AS corrections,
       count(*) FILTER (WHERE loaded_at > obs_ts + INTERVAL 30 DAY) AS late,
       count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS null_values,
       count(*) FILTER (WHERE frequency IS NOT NULL AND frequency NOT IN ('Intraday', 'Daily', 'Weekly',
             'Weekly on Friday', 'Weekly on Monday', 'Monthly', 'Quarterly')) AS bad_labels,
       min(obs_ts) AS first_ts, max(obs_ts) AS last_ts
FROM ids GROUP BY series_id
