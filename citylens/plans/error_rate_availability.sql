WITH l AS (SELECT DISTINCT ON (request_id) * FROM api_log),
w AS (SELECT 2 AS m UNION ALL SELECT 5),
g AS (
  SELECT w.m, time_bucket(to_minutes(w.m), l.ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         count(*) AS n, count(*) FILTER (WHERE status >= 500) AS n_5xx
  FROM l CROSS JOIN w GROUP BY 1, 2)
SELECT CAST(m AS INTEGER) AS window_minutes, window_start, n, n_5xx, n_5xx / n AS error_ratio,
       (n_5xx / (m * 60.0)) / greatest(n / (m * 60.0), 1.0) AS error_rate, 100.0 * (1 - n_5xx / n) AS availability_pct
FROM g
