-- uses: demand_targets
SELECT market_id, target, any_value(definition) AS definition, count(*) AS n_months,
       min(date) AS first_date, max(date) AS last_date, count(*) FILTER (WHERE value = 0) AS n_zero
FROM demand_targets GROUP BY market_id, target
