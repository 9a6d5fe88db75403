-- The verdict on every row of the three batches.
WITH outcomes AS (${operators.rule_outcomes}), reasons AS (
  SELECT feed, string_agg(label || ': ' || n || ' rows', '; ' ORDER BY rule_no) AS reason
  FROM (SELECT feed, rule_no, label, count(*) AS n FROM outcomes WHERE broken GROUP BY ALL)
  GROUP BY feed
)
SELECT feed, row_id, NOT bool_or(broken) AS is_valid,
       coalesce(string_agg(name, ',' ORDER BY rule_no) FILTER (broken), '') AS failed_rules,
       max(reason) FILTER (broken) AS rejection_reason
FROM outcomes LEFT JOIN reasons USING (feed) GROUP BY feed, row_id
