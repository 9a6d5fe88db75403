-- Sentiment responses with their elements, and whether all of those are readable.
SELECT *, coalesce(status = 'success' AND json_type(doc) = 'OBJECT' AND len(items) = len([
         r FOR r IN items
         IF regexp_full_match(r->>'value', '-?\d+') AND regexp_full_match(r->>'timestamp', '-?\d+')
       ]), false) AS usable
FROM (SELECT *, try_cast(body AS JSON) AS doc, json_extract(doc, '$.data[*]') AS items
      FROM api_responses WHERE api_name = 'fear_greed')
