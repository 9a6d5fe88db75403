SELECT api_name, fetched_at::DATE AS fetch_date, count(*) AS responses,
       count(*) FILTER (body IS NULL) AS null_bodies, count(*) FILTER (body = '') AS empty_bodies,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, max(fetched_at) AS last_fetched_at
FROM api_responses GROUP BY ALL
