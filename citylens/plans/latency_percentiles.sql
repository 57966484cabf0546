WITH l AS (SELECT DISTINCT ON (request_id) * FROM api_log),
x AS (SELECT endpoint, time_bucket(INTERVAL 2 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
             duration_ms / 1000.0 AS lat FROM l WHERE endpoint <> '/metrics'),
b(i, lo, hi) AS (VALUES (1, 0.0, 0.01), (2, 0.01, 0.025), (3, 0.025, 0.05), (4, 0.05, 0.1), (5, 0.1, 0.25),
                        (6, 0.25, 0.5), (7, 0.5, 1.0), (8, 1.0, 2.5), (9, 2.5, 5.0), (10, 5.0, 10.0), (11, 10.0, 'inf'::DOUBLE)),
g AS (SELECT endpoint, window_start, count(*) AS n, avg(lat) AS mean_s FROM x GROUP BY ALL),
c AS (SELECT g.endpoint, g.window_start, g.n, g.mean_s, b.i, b.lo, b.hi,
             (SELECT count(*) FROM x WHERE x.endpoint = g.endpoint AND x.window_start = g.window_start AND x.lat <= b.hi) AS c_hi,
             (SELECT count(*) FROM x WHERE x.endpoint = g.endpoint AND x.window_start = g.window_start AND x.lat <= b.lo) AS c_lo
      FROM g CROSS JOIN b),
first_b AS (SELECT *, row_number() OVER (PARTITION BY endpoint, window_start ORDER BY i) AS rn
            FROM c WHERE c_hi >= 0.95 * n)
SELECT endpoint, window_start, n, mean_s,
       CASE WHEN hi = 'inf'::DOUBLE THEN 10.0 ELSE lo + (hi - lo) * (0.95 * n - c_lo) / (c_hi - c_lo) END AS p95_s
FROM first_b WHERE rn = 1
