try_cast(regexp_replace(snapshot_time, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
  - coalesce(try_cast(ltrim(regexp_extract(snapshot_time, '[+-]\d\d:\d\d$'), '+') || ':00'
    AS INTERVAL),
             INTERVAL 0 HOUR)
