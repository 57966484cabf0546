WITH f AS (SELECT DISTINCT ON (circulation_id) * FROM fact_circulation
           WHERE fk_zone IS NOT NULL AND congestion_index IS NOT NULL),
t AS (SELECT time_id, make_date(first(annee), first(mois), 1) AS month FROM dim_time GROUP BY time_id),
r AS (SELECT f.fk_zone, t.month, CAST(f.congestion_index AS DOUBLE) AS c
      FROM f JOIN t ON f.fk_time = CAST(t.time_id AS DOUBLE)),
b AS (SELECT quantile_cont(c, 0.01) AS lo, quantile_cont(c, 0.99) AS hi FROM r),
s AS (SELECT fk_zone, month, avg(least(greatest(c, lo), hi)) AS y FROM r CROSS JOIN b GROUP BY fk_zone, month),
p AS (SELECT *, row_number() OVER (PARTITION BY fk_zone ORDER BY month) AS pos,
             count(*) OVER (PARTITION BY fk_zone) AS n FROM s),
g AS (SELECT fk_zone, max(n) AS n, max(month) AS last, arg_max(y, pos) AS y_n, arg_min(y, pos) AS y_1
      FROM p GROUP BY fk_zone),
pts AS (SELECT fk_zone, month, y, row_number() OVER (PARTITION BY fk_zone ORDER BY month) AS j FROM p WHERE pos > n - 12),
cnt AS (SELECT fk_zone, count(*) AS len FROM pts GROUP BY fk_zone),
h AS (SELECT g.*, cnt.len, hh AS step, g.last + to_months(CAST(hh AS INTEGER)) AS m
      FROM g JOIN cnt USING (fk_zone) CROSS JOIN generate_series(1, 12) AS gs(hh)),
bs AS (SELECT h.*,
              (SELECT arg_max(y, month) FROM pts WHERE pts.fk_zone = h.fk_zone AND month(pts.month) = month(h.m)) AS same,
              (SELECT first(y) FROM pts WHERE pts.fk_zone = h.fk_zone AND pts.j = ((h.step - 1) % h.len) + 1) AS cyc
       FROM h),
yh AS (SELECT *, greatest(0.0, coalesce(same, cyc) + step * CASE WHEN n >= 2 THEN (y_n - y_1) / (n - 1) ELSE 0 END) AS yhat
       FROM bs)
SELECT fk_zone, CAST(step AS INTEGER) AS step, CAST(m AS DATE) AS month, yhat,
       CASE WHEN yhat < 2 THEN 'FLUIDE' WHEN yhat < 3 THEN 'MODÉRÉ' WHEN yhat < 5 THEN 'CHARGÉ' ELSE 'CRITIQUE' END AS band
FROM yh
