WITH objects AS (
  SELECT *, ['id', 'symbol', 'name', 'current_price', 'market_cap', 'total_volume',
             'circulating_supply', 'price_change_percentage_24h',
             'price_change_percentage_7d_in_currency',
             'price_change_percentage_30d_in_currency'] AS wanted
  FROM (${sources.market_objects})
), fields AS (
  SELECT *, unnest(list_distinct(json_keys(item) || wanted)) AS field_name FROM objects
)
SELECT field_name,
       CASE coalesce(json_type(item, '$."' || field_name || '"'), '')
         WHEN '' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
       END AS json_type,
       list_contains(wanted, field_name) AS expected,
       count(*) AS occurrences, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields GROUP BY ALL
