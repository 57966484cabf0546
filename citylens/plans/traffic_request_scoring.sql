WITH f AS (SELECT DISTINCT ON (circulation_id) * FROM fact_circulation
           WHERE fk_zone IS NOT NULL AND congestion_index IS NOT NULL),
t AS (SELECT time_id, make_date(first(annee), first(mois), 1) AS month FROM dim_time GROUP BY time_id),
r AS (SELECT t.month, CAST(f.congestion_index AS DOUBLE) AS c FROM f JOIN t ON f.fk_time = CAST(t.time_id AS DOUBLE)),
b AS (SELECT quantile_cont(c, 0.01) AS lo, quantile_cont(c, 0.99) AS hi FROM r),
s AS (SELECT month, avg(least(greatest(c, lo), hi)) AS y FROM r CROSS JOIN b GROUP BY month),
p AS (SELECT *, row_number() OVER (ORDER BY month) AS pos, count(*) OVER () AS n FROM s),
g AS (SELECT max(n) AS n, max(month) AS last, arg_max(y, pos) AS y_n, arg_min(y, pos) AS y_1 FROM p),
pts AS (SELECT month, y, row_number() OVER (ORDER BY month) AS j FROM p WHERE pos > n - 12),
cnt AS (SELECT count(*) AS len FROM pts),
h AS (SELECT g.*, cnt.len, hh AS step, g.last + to_months(CAST(hh AS INTEGER)) AS m
      FROM g CROSS JOIN cnt CROSS JOIN generate_series(1, 36) AS gs(hh)),
bs AS (SELECT h.*, (SELECT arg_max(y, month) FROM pts WHERE month(pts.month) = month(h.m)) AS same,
              (SELECT first(y) FROM pts WHERE pts.j = ((h.step - 1) % h.len) + 1) AS cyc FROM h),
fc AS (SELECT step, m, greatest(0.0, coalesce(same, cyc) + step * CASE WHEN n >= 2 THEN (y_n - y_1) / (n - 1) ELSE 0 END) AS yhat
       FROM bs),
l AS (SELECT DISTINCT ON (request_id) * FROM api_log WHERE objective = '1'),
q AS (SELECT request_id,
             CASE WHEN NOT (json_valid(input_json) AND json_type(input_json) = 'OBJECT') THEN 12
                  WHEN json_type(input_json, '$.steps') IS NULL OR json_type(input_json, '$.steps') = 'NULL' THEN 12
                  WHEN json_type(input_json, '$.steps') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(input_json, '$.steps') AS BIGINT)
             END AS steps FROM l)
SELECT q.request_id, CAST(fc.step AS INTEGER) AS step, CAST(fc.m AS DATE) AS month, fc.yhat,
       CASE WHEN fc.yhat < 2 THEN 'FLUIDE' WHEN fc.yhat < 3 THEN 'MODÉRÉ' WHEN fc.yhat < 5 THEN 'CHARGÉ' ELSE 'CRITIQUE' END AS band
FROM q JOIN fc ON fc.step <= q.steps WHERE q.steps BETWEEN 1 AND 36
