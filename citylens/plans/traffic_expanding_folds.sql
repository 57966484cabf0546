WITH f AS (SELECT DISTINCT ON (circulation_id) * FROM fact_circulation
           WHERE fk_zone IS NOT NULL AND congestion_index IS NOT NULL),
t AS (SELECT time_id, make_date(first(annee), first(mois), 1) AS month FROM dim_time GROUP BY time_id),
r AS (SELECT f.fk_zone, t.month, CAST(f.congestion_index AS DOUBLE) AS c
      FROM f JOIN t ON f.fk_time = CAST(t.time_id AS DOUBLE)),
b AS (SELECT quantile_cont(c, 0.01) AS lo, quantile_cont(c, 0.99) AS hi FROM r),
s AS (SELECT fk_zone, month, avg(least(greatest(c, lo), hi)) AS y FROM r CROSS JOIN b GROUP BY fk_zone, month),
p AS (SELECT *, row_number() OVER (PARTITION BY fk_zone ORDER BY month) AS pos,
             count(*) OVER (PARTITION BY fk_zone) AS n FROM s),
k AS (SELECT *, least(4, greatest(2, n // 5)) AS k FROM p WHERE n >= 3),
kt AS (SELECT *, n // (k + 1) AS t FROM k),
ff AS (SELECT kt.*, fold FROM kt, generate_series(1, kt.k) AS g(fold)),
rr AS (SELECT *, n - (k - fold + 1) * t + 1 AS lo, n - (k - fold) * t AS hi FROM ff)
SELECT fk_zone, CAST(fold AS INTEGER) AS fold, CAST(month AS DATE) AS month,
       CASE WHEN pos BETWEEN lo AND hi THEN 'test' ELSE 'train' END AS role
FROM rr WHERE pos <= hi
