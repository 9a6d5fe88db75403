-- Every object of the usable market responses.
SELECT response_id, fetched_at, (generate_subscripts(items, 1) - 1)::INT AS item_no,
       unnest(items) AS item
FROM (SELECT *, json_extract(try_cast(body AS JSON), '$[*]') AS items FROM api_responses
      WHERE api_name = 'coingecko_market' AND status = 'success')
WHERE list_bool_and([json_type(entry) = 'OBJECT' FOR entry IN items])
