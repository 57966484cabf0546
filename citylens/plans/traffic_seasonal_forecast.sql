WITH f AS (SELECT DISTINCT ON (circulation_id) * FROM fact_circulation
           WHERE fk_zone IS NOT NULL AND congestion_index IS NOT NULL),
t AS (SELECT time_id, make_date(first(annee), first(mois), 1) AS month FROM dim_time GROUP BY time_id),
r AS (SELECT f.fk_zone, t.month, CAST(f.congestion_index AS DOUBLE) AS c
      FROM f JOIN t ON f.fk_time = CAST(t.time_id AS DOUBLE)),
b AS (SELECT quantile_cont(c, 0.01) AS lo, quantile_cont(c, 0.99) AS hi FROM r),
s AS (SELECT fk_zone, month, avg(least(greatest(c, lo), hi)) AS y FROM r CROSS JOIN b GROUP BY fk_zone, month),
p AS (SELECT *, row_number() OVER (PARTITION BY fk_zone ORDER BY month) AS pos,
             count(*) OVER (PARTITION BY fk_zone) AS n FROM s),
sp AS (SELECT fk_zone, min(month) AS first, max(month) AS last FROM s GROUP BY fk_zone
       HAVING datediff('month', min(month), max(month)) >= 11),
tg AS (SELECT sp.fk_zone, sp.last, hh AS h, sp.last + to_months(CAST(hh - 12 AS INTEGER)) AS src
       FROM sp CROSS JOIN generate_series(1, 12) AS gs(hh)),
fy AS (SELECT tg.fk_zone, tg.last, tg.h, s.y FROM tg ASOF JOIN s ON tg.fk_zone = s.fk_zone AND tg.src >= s.month)
SELECT fy.fk_zone, CAST(st AS INTEGER) AS step, CAST(fy.last + to_months(CAST(st AS INTEGER)) AS DATE) AS month, fy.y AS yhat
FROM fy CROSS JOIN generate_series(1, 36) AS gs(st) WHERE (st - 1) % 12 + 1 = fy.h
