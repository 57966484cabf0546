WITH l AS (SELECT DISTINCT ON (request_id) * FROM api_log),
g AS (SELECT endpoint, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
             count(*) AS n_requests, count(*) FILTER (WHERE status >= 500) AS n_errors FROM l GROUP BY ALL)
SELECT endpoint, window_start, window_start + INTERVAL 5 MINUTE AS window_end, n_requests, n_errors,
       n_requests / 300.0 AS rate_per_s
FROM g
