WITH RECURSIVE links AS MATERIALIZED (
  SELECT coin_a AS coin_id, first(coin_b ORDER BY round(correlation, 6) DESC, coin_b) AS linked_to
  FROM (${analytics.leader_pairs}) WHERE round(correlation, 6) >= 0.6 GROUP BY coin_a
), edges AS (
  SELECT coin_id AS a, linked_to AS b FROM links UNION SELECT linked_to, coin_id FROM links
), reachable AS (
  SELECT DISTINCT coin_id, coin_id AS other FROM processed_market
  UNION SELECT coin_id, b FROM reachable JOIN edges ON other = a
)
SELECT coin_id, linked_to, min(other) AS group_id, count(*) AS group_size
FROM reachable LEFT JOIN links USING (coin_id) GROUP BY ALL
