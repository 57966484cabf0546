WITH f AS (SELECT DISTINCT ON (circulation_id) * FROM fact_circulation
           WHERE fk_zone IS NOT NULL AND congestion_index IS NOT NULL),
t AS (SELECT time_id, make_date(first(annee), first(mois), 1) AS month FROM dim_time GROUP BY time_id),
r AS (SELECT f.fk_zone, t.month, CAST(f.congestion_index AS DOUBLE) AS c
      FROM f JOIN t ON f.fk_time = CAST(t.time_id AS DOUBLE)),
b AS (SELECT quantile_cont(c, 0.01) AS lo, quantile_cont(c, 0.99) AS hi FROM r),
s AS (SELECT fk_zone, month, avg(least(greatest(c, lo), hi)) AS y FROM r CROSS JOIN b GROUP BY fk_zone, month),
p AS (SELECT *, row_number() OVER (PARTITION BY fk_zone ORDER BY month) AS pos,
             count(*) OVER (PARTITION BY fk_zone) AS n FROM s),
d AS (
  SELECT fk_zone, month, y, pos, n,
         CASE WHEN pos > 6 AND pos <= n - 6 THEN
           (0.5 * lag(y, 6) OVER w + 0.5 * lead(y, 6) OVER w + lag(y, 1) OVER w + lag(y, 2) OVER w + lag(y, 3) OVER w
            + lag(y, 4) OVER w + lag(y, 5) OVER w + lead(y, 1) OVER w + lead(y, 2) OVER w + lead(y, 3) OVER w
            + lead(y, 4) OVER w + lead(y, 5) OVER w + y) / 12 END AS trend,
         (pos - 1) % 12 AS phase
  FROM p WHERE n >= 24 WINDOW w AS (PARTITION BY fk_zone ORDER BY pos)),
raw AS (SELECT fk_zone, phase, avg(y - trend) AS raw FROM d GROUP BY fk_zone, phase),
sea AS (SELECT fk_zone, phase, raw - avg(raw) OVER (PARTITION BY fk_zone) AS seasonal FROM raw)
SELECT d.fk_zone, CAST(d.month AS DATE) AS month, d.y, d.trend, sea.seasonal, d.y - d.trend - sea.seasonal AS resid
FROM d LEFT JOIN sea ON d.fk_zone = sea.fk_zone AND d.phase = sea.phase
