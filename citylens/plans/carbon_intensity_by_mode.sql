WITH f AS (SELECT DISTINCT ON (conso_id) * FROM fact_energieconsomation),
e AS (
  SELECT f.co2_kg, f.energie_kwh,
         CASE WHEN lower(trim(d.mode)) = '' THEN NULL
              WHEN lower(trim(d.mode)) = 'metro' THEN 'métro'
              WHEN lower(trim(d.mode)) = 'car' THEN 'voiture' ELSE lower(trim(d.mode)) END AS mode
  FROM f LEFT JOIN dim_energietransport d ON f.fk_energie = d.energy_id),
g AS (SELECT mode, sum(co2_kg) AS co2_sum, sum(energie_kwh) AS kwh_sum FROM e WHERE mode IS NOT NULL GROUP BY mode)
SELECT mode, co2_sum, kwh_sum, co2_sum / (kwh_sum / 1000) AS intensity FROM g WHERE kwh_sum IS NOT NULL AND kwh_sum <> 0
