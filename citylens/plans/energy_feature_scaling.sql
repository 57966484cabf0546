WITH f AS (SELECT DISTINCT ON (conso_id) conso_id, activity_value AS x FROM fact_energieconsomation),
s AS (SELECT avg(x) AS mu, stddev_pop(x) AS sd, min(x) AS lo, max(x) AS hi, quantile_cont(x, 0.25) AS p25,
             quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75 FROM f)
SELECT conso_id,
       CASE WHEN x IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (x - mu) / sd END AS z,
       CASE WHEN x IS NULL THEN NULL ELSE (x - p50) / CASE WHEN p75 - p25 = 0 THEN 1.0 ELSE p75 - p25 END END AS robust,
       CASE WHEN x IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS minmax
FROM f CROSS JOIN s
