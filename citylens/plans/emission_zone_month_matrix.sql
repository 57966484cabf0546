WITH f AS (SELECT DISTINCT ON (conso_id) * FROM fact_energieconsomation),
e AS (SELECT f.fk_zone AS zone_id, f.co2_kg,
             coalesce(date_trunc('month', d.date), make_date(d.annee, d.mois, 1)) AS month
      FROM f LEFT JOIN dim_energietransport d ON f.fk_energie = d.energy_id),
z AS (SELECT DISTINCT zone_id FROM e WHERE zone_id IS NOT NULL),
m AS (SELECT DISTINCT month FROM e WHERE month IS NOT NULL),
s AS (SELECT zone_id, month, sum(co2_kg) AS co2_sum FROM e GROUP BY zone_id, month)
SELECT z.zone_id, CAST(m.month AS DATE) AS month, coalesce(s.co2_sum, 0) AS co2_sum
FROM z CROSS JOIN m LEFT JOIN s ON s.zone_id = z.zone_id AND s.month = m.month
