-- uses: prepare_panels
SELECT p.* FROM prepare_panels p
JOIN (SELECT market_id, max(date) AS date FROM prepare_panels GROUP BY market_id) m
  ON m.market_id = p.market_id AND m.date = p.date
