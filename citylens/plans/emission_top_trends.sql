WITH f AS (SELECT DISTINCT ON (conso_id) * FROM fact_energieconsomation),
e AS (SELECT f.fk_zone AS zone_id, f.co2_kg,
             CASE WHEN lower(trim(d.mode)) = '' THEN NULL WHEN lower(trim(d.mode)) = 'metro' THEN 'métro'
                  WHEN lower(trim(d.mode)) = 'car' THEN 'voiture' ELSE lower(trim(d.mode)) END AS mode,
             CAST(coalesce(date_trunc('month', d.date), make_date(d.annee, d.mois, 1)) AS DATE) AS month
      FROM f LEFT JOIN dim_energietransport d ON f.fk_energie = d.energy_id),
tz AS (SELECT zone_id FROM e WHERE zone_id IS NOT NULL GROUP BY zone_id ORDER BY sum(co2_kg) DESC NULLS LAST, zone_id LIMIT 3),
tm AS (SELECT mode FROM e WHERE mode IS NOT NULL GROUP BY mode ORDER BY sum(co2_kg) DESC NULLS LAST, mode LIMIT 3)
SELECT 'zone' AS kind, CAST(zone_id AS VARCHAR) AS member, month, sum(co2_kg) AS co2_sum
FROM e WHERE month IS NOT NULL AND zone_id IN (SELECT zone_id FROM tz) GROUP BY zone_id, month
UNION ALL
SELECT 'mode', mode, month, sum(co2_kg) FROM e WHERE month IS NOT NULL AND mode IN (SELECT mode FROM tm) GROUP BY mode, month
