-- The readings of all usable responses.
SELECT response_id, item_no, (r->>'value')::INT AS index_value,
       coalesce(r->>'value_classification', '') AS classification,
       epoch_ms((r->>'timestamp')::BIGINT * 1000) AS timestamp, 'alternative_me' AS source,
       fetched_at
FROM (SELECT *, (generate_subscripts(items, 1) - 1)::INT AS item_no, unnest(items) AS r
      FROM (${sources.sentiment_responses}) WHERE usable)
