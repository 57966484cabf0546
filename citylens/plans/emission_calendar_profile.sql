WITH f AS (SELECT DISTINCT ON (conso_id) * FROM fact_energieconsomation),
e AS (SELECT f.co2_kg, coalesce(date_trunc('month', d.date), make_date(d.annee, d.mois, 1)) AS month
      FROM f LEFT JOIN dim_energietransport d ON f.fk_energie = d.energy_id),
r AS (SELECT * FROM e WHERE month IS NOT NULL AND co2_kg IS NOT NULL),
g AS (
  SELECT 'month' AS grain, strftime(month, '%Y-%m') AS period, co2_kg FROM r
  UNION ALL SELECT 'month_of_year', CAST(month(month) AS VARCHAR), co2_kg FROM r
  UNION ALL SELECT 'year', CAST(year(month) AS VARCHAR), co2_kg FROM r)
SELECT grain, period, count(*) AS n_rows, sum(co2_kg) AS sum, avg(co2_kg) AS mean, stddev_samp(co2_kg) AS sd,
       min(co2_kg) AS min, max(co2_kg) AS max
FROM g GROUP BY grain, period
