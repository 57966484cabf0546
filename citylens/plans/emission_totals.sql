WITH f AS (SELECT DISTINCT ON (conso_id) * FROM fact_energieconsomation),
e AS (
  SELECT f.co2_kg, f.energie_kwh,
         coalesce(date_trunc('month', d.date), make_date(d.annee, d.mois, 1)) AS month
  FROM f LEFT JOIN dim_energietransport d ON f.fk_energie = d.energy_id),
m AS (SELECT month, sum(co2_kg) AS t FROM e WHERE month IS NOT NULL GROUP BY month)
SELECT sum(co2_kg) AS total_co2_kg, min(co2_kg) AS row_min, max(co2_kg) AS row_max, stddev_samp(co2_kg) AS row_sd,
       (SELECT avg(t) FROM m) AS monthly_mean, (SELECT max(t) FROM m) AS monthly_peak,
       (SELECT min(t) FROM m) AS monthly_low, (SELECT stddev_samp(t) FROM m) AS monthly_sd,
       sum(co2_kg) / 1000 AS total_tonnes, sum(energie_kwh) / 1000 AS total_mwh
FROM e
